WITH history AS (
    SELECT *, year::BIGINT * 12 + month AS month_no
    FROM rankings
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
        AND player_id IN (SELECT player_id FROM players)
), valued AS (
    SELECT time_control, player_id, month_no, max(rating) AS rating
    FROM (
        SELECT 'Classique' AS time_control, player_id, month_no, rating FROM history
        UNION ALL SELECT 'Rapide', player_id, month_no, elo_rapid FROM history
        UNION ALL SELECT 'Blitz', player_id, month_no, elo_blitz FROM history
    ) v
    WHERE v.rating IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT time_control, year, month, player_id, arg_max(v.rating, v.month_no) AS rating,
        bool_and(v.month_no < m.month_no) AS carried
    FROM (SELECT DISTINCT year, month, month_no FROM history) m
    JOIN valued v ON v.month_no <= m.month_no
    GROUP BY ALL
), played AS (
    SELECT termination AS time_control, year(game_date) AS year, month(game_date) AS month,
        player_id, count() AS nb
    FROM (
        SELECT game_id, termination, game_date, white_id AS player_id FROM games
        UNION SELECT game_id, termination, game_date, black_id FROM games
    )
    GROUP BY ALL
)
SELECT listed.*,
    row_number() OVER (
        PARTITION BY time_control, year, month ORDER BY rating DESC, player_id
    )::INTEGER AS rank,
    try_cast(rating::BIGINT - lag(rating) OVER (
        PARTITION BY time_control, player_id ORDER BY year, month
    ) AS INTEGER) AS gain,
    coalesce(nb, 0) AS nb_games
FROM listed
LEFT JOIN played USING (time_control, year, month, player_id)
