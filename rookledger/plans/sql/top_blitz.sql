FROM (${blitz_list}) ORDER BY elo_blitz DESC, player_id LIMIT 10
