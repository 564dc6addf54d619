SELECT player_id, name,
    count() FILTER (outcome = 'W') AS wins,
    count() FILTER (outcome = 'D') AS draws,
    count() FILTER (outcome = 'L') AS losses
FROM players LEFT JOIN (${game_sides}) USING (player_id)
GROUP BY ALL
