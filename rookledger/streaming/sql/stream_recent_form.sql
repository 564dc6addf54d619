SELECT player_id, count() AS nb, max(game_id) AS last_game_id, last5_results
FROM (${game_sides}) JOIN (${recent_form}) USING (player_id)
GROUP BY ALL
