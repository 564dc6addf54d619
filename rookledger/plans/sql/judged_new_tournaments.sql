WITH requests AS (FROM change_requests WHERE kind = 'add_tournament'), faults AS (
    SELECT *,
        CASE
            WHEN tournament_id IN (SELECT tournament_id FROM tournaments) THEN 'id_taken'
            WHEN EXISTS (
                FROM requests earlier
                WHERE earlier.tournament_id = own.tournament_id
                    AND earlier.request_id < own.request_id
            ) THEN 'id_requested_before'
        END AS fault
    FROM requests own
)
SELECT *, count(fault) OVER (PARTITION BY batch_id) = 0 AS accepted FROM faults
