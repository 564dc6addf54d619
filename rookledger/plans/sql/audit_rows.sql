SELECT
    (SELECT coalesce(max(id), 0) FROM deletions_log) + row_number() OVER (ORDER BY tournament_id)
        AS id,
    'tournament' AS entity, tournament_id AS entity_id,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS deleted_at
FROM (${deleted_tournaments})
