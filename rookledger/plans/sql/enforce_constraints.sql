WITH entries AS (
    SELECT *, CASE
        WHEN tournament_id IS NULL OR player_id IS NULL THEN 'null_key'
        WHEN tournament_id NOT IN (SELECT tournament_id FROM tournaments)
            OR player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_parent'
        WHEN row_number() OVER (
            PARTITION BY tournament_id, player_id ORDER BY registration_date NULLS LAST
        ) > 1 THEN 'duplicate_key'
    END AS reason
    FROM registrations
), history AS (
    SELECT *, CASE
        WHEN player_id IS NULL OR year IS NULL OR month IS NULL THEN 'null_key'
        WHEN player_id NOT IN (SELECT player_id FROM players) THEN 'unknown_parent'
        WHEN row_number() OVER (
            PARTITION BY player_id, year, month ORDER BY rating DESC NULLS LAST
        ) > 1 THEN 'duplicate_key'
    END AS reason
    FROM rankings
), entered AS (
    SELECT tournament_id, player_id FROM entries WHERE reason IS NULL
), played AS (
    SELECT g.*, CASE
        WHEN g.tournament_id IS NULL OR white_id IS NULL OR black_id IS NULL THEN 'null_key'
        WHEN g.tournament_id NOT IN (SELECT tournament_id FROM tournaments)
            OR white_id NOT IN (SELECT player_id FROM players)
            OR black_id NOT IN (SELECT player_id FROM players) THEN 'unknown_parent'
        WHEN result NOT IN ('1-0', '0-1', '1/2-1/2', '0.5-0.5') THEN 'bad_result'
        WHEN white_id = black_id THEN 'self_play'
        WHEN w.player_id IS NULL OR b.player_id IS NULL THEN 'unregistered'
    END AS reason
    FROM games g
    LEFT JOIN entered w ON w.tournament_id = g.tournament_id AND w.player_id = white_id
    LEFT JOIN entered b ON b.tournament_id = g.tournament_id AND b.player_id = black_id
), orphans AS (
    SELECT * FROM players
    WHERE player_id NOT IN (
        SELECT player_id FROM history WHERE reason IS NULL
        UNION SELECT white_id FROM played WHERE reason IS NULL
        UNION SELECT black_id FROM played WHERE reason IS NULL
    )
)
SELECT 'registrations' AS table_name, tournament_id, player_id, NULL::BIGINT AS game_id,
    NULL::INTEGER AS year, NULL::INTEGER AS month, NULL::INTEGER AS rating, registration_date,
    coalesce(reason, 'purged') AS reason
FROM entries
WHERE entries.reason IS NOT NULL OR player_id IN (SELECT player_id FROM orphans)
UNION ALL
SELECT 'rankings', NULL, player_id, NULL, year, month, rating, NULL, reason
FROM history WHERE reason IS NOT NULL
UNION ALL
SELECT 'games', tournament_id, NULL, game_id, NULL, NULL, NULL, NULL, reason
FROM played WHERE reason IS NOT NULL
UNION ALL
SELECT 'players', NULL, player_id, NULL, NULL, NULL, rating, NULL, 'purged' FROM orphans
