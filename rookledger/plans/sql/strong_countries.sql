FROM (${country_average}) WHERE elo_moyen >= 2400 ORDER BY elo_moyen DESC, country
