SELECT player_id, name, rating, 2025 - birth_year AS age
FROM players
WHERE birth_year > 2025 - 20
ORDER BY rating DESC NULLS LAST, player_id
LIMIT 5
