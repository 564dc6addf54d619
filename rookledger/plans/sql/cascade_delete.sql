WITH deleted_players AS (
    SELECT player_id
    FROM players SEMI JOIN (FROM change_requests WHERE kind = 'delete_player') USING (player_id)
), all_rows AS (
    SELECT 'players' AS table_name, player_id FROM players
    UNION ALL BY NAME SELECT 'rankings' AS table_name, player_id FROM rankings
    UNION ALL BY NAME SELECT 'tournaments' AS table_name, tournament_id FROM tournaments
    UNION ALL BY NAME
    SELECT 'registrations' AS table_name, tournament_id, player_id FROM registrations
    UNION ALL BY NAME
    SELECT 'games' AS table_name, tournament_id, game_id, white_id, black_id FROM games
), reached AS (
    SELECT *, tournament_id IN (${deleted_tournaments}) AS by_tournament,
        player_id IN (FROM deleted_players) OR white_id IN (FROM deleted_players)
            OR black_id IN (FROM deleted_players) AS by_player
    FROM all_rows
)
SELECT table_name, tournament_id, player_id, game_id,
    if(by_tournament, if(by_player, 'both', 'tournament'), 'player') AS cause
FROM reached
WHERE by_tournament OR by_player
