SELECT *, false AS is_new FROM players
UNION ALL BY NAME
SELECT player_id, name, title, country, rating, birth_year, gender, true AS is_new
FROM (${judged_new_players})
WHERE accepted
