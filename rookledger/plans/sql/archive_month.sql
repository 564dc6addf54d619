SELECT player_id, rating, NULL::INTEGER AS elo_rapid, NULL::INTEGER AS elo_blitz,
    (row_number() OVER (ORDER BY rating DESC NULLS LAST, player_id))::INTEGER AS rank,
    7 AS month, 2025 AS year
FROM players ANTI JOIN (FROM rankings WHERE year = 2025 AND month = 7) USING (player_id)
