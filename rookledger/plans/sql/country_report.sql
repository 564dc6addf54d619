SELECT country, count() AS nb,
    count() FILTER (gender = 'F') AS women,
    count() FILTER (birth_year > 2025 - 20) AS juniors,
    count(nullif(title, '')) AS titled,
    avg(rating) AS elo_moyen,
    avg(2025 - birth_year::BIGINT) AS age_moyen,
    first(player_id ORDER BY rating DESC NULLS LAST, player_id) AS leader_id,
    max(rating) AS leader_rating,
    (SELECT count() FROM tournaments WHERE category = country) AS hosted
FROM players
WHERE length(country) > 0
GROUP BY country
