WITH requests AS (FROM change_requests WHERE kind = 'add_player'), faults AS (
    SELECT *,
        CASE
            WHEN player_id IS NULL THEN 'missing_id'
            WHEN name IS NULL THEN 'missing_name'
            WHEN player_id IN (SELECT player_id FROM players) THEN 'id_taken'
            WHEN EXISTS (
                FROM requests earlier
                WHERE earlier.player_id = own.player_id
                    AND earlier.request_id < own.request_id
            ) THEN 'id_requested_before'
        END AS fault
    FROM requests own
)
SELECT *, count(fault) OVER (PARTITION BY batch_id) = 0 AS accepted FROM faults
