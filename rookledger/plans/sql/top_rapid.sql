FROM (${rapid_list}) ORDER BY elo_rapid DESC, player_id LIMIT 10
