WITH standing AS (
    SELECT DISTINCT ON (player_id, list_date) player_id, list_date, pays AS country, elo_standard
    FROM players_import
    WHERE player_id IS NOT NULL AND list_date IS NOT NULL AND pays <> ''
    ORDER BY arrival_no DESC
), spells AS (
    SELECT country AS own, list_date AS since, elo_standard,
        lag(country) OVER career AS former, lead(list_date) OVER career AS ended
    FROM standing
    WINDOW career AS (PARTITION BY player_id ORDER BY list_date)
), grid AS (
    SELECT country, list_date
    FROM (SELECT country, min(list_date) AS founded FROM standing GROUP BY country)
    JOIN (SELECT DISTINCT list_date FROM standing) ON list_date >= founded
), leavers AS (
    SELECT former AS country, since AS list_date, count() AS nb
    FROM spells WHERE former <> own GROUP BY ALL
)
SELECT country, list_date, count(own) AS members,
    count(own) FILTER (since = list_date AND former IS NULL) AS newcomers,
    count(own) FILTER (since = list_date AND former <> own) AS arrivals,
    coalesce(max(nb), 0) AS departures, avg(elo_standard) AS elo_moyen
FROM grid
LEFT JOIN leavers USING (country, list_date)
LEFT JOIN spells ON own = country AND since <= list_date AND coalesce(ended > list_date, true)
GROUP BY country, list_date
