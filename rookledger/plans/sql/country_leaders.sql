SELECT DISTINCT ON (country) country, player_id, name, rating
FROM players
ORDER BY rating DESC NULLS LAST, player_id
