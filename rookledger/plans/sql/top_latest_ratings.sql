SELECT player_id, name, latest.rating
FROM (${latest_rankings}) latest JOIN players USING (player_id)
ORDER BY latest.rating DESC NULLS LAST, player_id
LIMIT 20
