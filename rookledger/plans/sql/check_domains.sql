SELECT 'games' AS table_name, game_id AS row_id, 'bad_result' AS rule
FROM games WHERE result NOT IN ('1-0', '0-1', '1/2-1/2')
UNION ALL
SELECT 'games', game_id, 'self_play' FROM games WHERE white_id = black_id
UNION ALL
SELECT 'players_import', arrival_no, 'null_name' FROM players_import WHERE nom IS NULL
