WITH decided AS (
    SELECT *,
        CASE
            WHEN verdict <> 'accepted' THEN 'unregistered'
            WHEN bool_and(verdict = 'accepted') OVER (PARTITION BY batch_id) THEN 'recorded'
            ELSE 'batch_aborted'
        END AS status
    FROM (${judged_submissions})
)
SELECT submission_id, batch_id, status,
    CASE WHEN status = 'recorded' THEN (SELECT coalesce(max(game_id), 0) FROM games)
        + row_number() OVER (PARTITION BY status ORDER BY submission_id) END AS game_id,
    tournament_id, white_id, black_id, if(result = '0.5-0.5', '1/2-1/2', result) AS result
FROM decided
