SELECT player_id, elo_standard AS rating, elo_rapid, elo_blitz,
    (row_number() OVER best_first)::INTEGER AS rank,
    month(list_date)::INTEGER AS month, year(list_date)::INTEGER AS year
FROM (${rating_records}) SEMI JOIN (${load_players}) USING (player_id)
WINDOW best_first AS (
    PARTITION BY last_day(list_date)
    ORDER BY elo_standard DESC NULLS LAST, player_id, file_no, line_no
)
