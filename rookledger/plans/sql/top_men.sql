SELECT player_id, name, rating
FROM players
WHERE gender = 'M'
ORDER BY rating DESC NULLS LAST, player_id
LIMIT 10
