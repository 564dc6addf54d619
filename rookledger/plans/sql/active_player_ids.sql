SELECT DISTINCT unnest([white_id, black_id]) AS player_id FROM games
