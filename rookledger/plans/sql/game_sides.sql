SELECT game_id, 'white' AS colour, tournament_id, white_id AS player_id, black_id AS opponent_id,
    MAP {'1-0': 'W', '0-1': 'L', '1/2-1/2': 'D', '0.5-0.5': 'D'}[result] AS outcome
FROM games
UNION ALL
SELECT game_id, 'black', tournament_id, black_id, white_id,
    MAP {'1-0': 'L', '0-1': 'W', '1/2-1/2': 'D', '0.5-0.5': 'D'}[result]
FROM games
