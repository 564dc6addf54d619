SELECT player_id, name, year, month, rankings.rating,
    (row_number() OVER best_first)::INTEGER AS rank
FROM rankings JOIN players USING (player_id)
WHERE year IS NOT NULL AND month IS NOT NULL
WINDOW best_first AS (PARTITION BY year, month ORDER BY rankings.rating DESC NULLS LAST, player_id)
