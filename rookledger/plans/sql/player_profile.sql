SELECT player_id, players.name, country, rating,
    (row_number() OVER (ORDER BY rating DESC NULLS LAST, player_id))::INTEGER AS world_rank,
    (row_number() OVER (PARTITION BY country ORDER BY rating DESC NULLS LAST, player_id))::INTEGER
        AS country_rank,
    percent_rank() OVER (ORDER BY rating NULLS FIRST) AS percentile,
    wins, draws, losses, last5_results,
    (SELECT max(r.rating) FROM rankings r WHERE r.player_id = players.player_id) AS peak_rating,
    (SELECT count(DISTINCT tournament_id) FROM registrations r
        WHERE r.player_id = players.player_id) AS tournaments_entered
FROM players
JOIN (${player_score}) USING (player_id)
LEFT JOIN (${recent_form}) USING (player_id)
