FROM (${country_leaders}) ORDER BY rating DESC NULLS LAST, player_id LIMIT 20
