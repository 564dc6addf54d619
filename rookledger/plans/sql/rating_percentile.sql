SELECT player_id, name, rating, percent_rank() OVER (ORDER BY rating NULLS FIRST) AS percentile
FROM players
ORDER BY rating DESC NULLS LAST, player_id
LIMIT 20
