SELECT player_id, elo_standard AS rating, elo_rapid, elo_blitz, month(list_date)::INTEGER AS month,
    year(list_date)::INTEGER AS year, arrival_no
FROM rankings_import
WHERE player_id IS NOT NULL AND list_date IS NOT NULL
