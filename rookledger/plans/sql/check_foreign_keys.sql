SELECT relationship, missing_id, count() AS nb
FROM (
    SELECT 'games.white_id' AS relationship, white_id AS missing_id
    FROM games ANTI JOIN players ON white_id = player_id
    UNION ALL
    SELECT 'games.black_id', black_id FROM games ANTI JOIN players ON black_id = player_id
    UNION ALL
    SELECT 'games.tournament_id', tournament_id
    FROM games ANTI JOIN tournaments USING (tournament_id)
    UNION ALL
    SELECT 'registrations.player_id', player_id
    FROM registrations ANTI JOIN players USING (player_id)
    UNION ALL
    SELECT 'registrations.tournament_id', tournament_id
    FROM registrations ANTI JOIN tournaments USING (tournament_id)
    UNION ALL
    SELECT 'rankings.player_id', player_id FROM rankings ANTI JOIN players USING (player_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
