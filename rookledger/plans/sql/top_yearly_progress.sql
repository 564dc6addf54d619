SELECT player_id, name, delta
FROM (${yearly_progress}) JOIN players USING (player_id)
WHERE year = 2025
ORDER BY delta DESC NULLS LAST, player_id
LIMIT 10
