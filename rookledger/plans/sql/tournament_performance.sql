SELECT tournament_id, player_id, name, avg(coalesce(score, 0.5)) AS points_par_partie
FROM (${scored_sides}) JOIN players USING (player_id)
GROUP BY ALL
