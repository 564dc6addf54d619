SELECT tournament_id, player_id, name, coalesce(sum(score), 0) AS pts
FROM (${scored_sides}) JOIN players USING (player_id)
GROUP BY ALL
