WITH accepted AS MATERIALIZED (FROM (${judged_submissions}) WHERE verdict = 'accepted'),
    results AS MATERIALIZED (
        FROM games SEMI JOIN accepted USING (tournament_id) UNION ALL BY NAME FROM accepted
    )
FROM (WITH games AS (FROM results) FROM (${tournament_standings}))
