FROM players SELECT country, avg(rating) AS elo_moyen WHERE length(country) > 0 GROUP BY ALL
