FROM games
UNION ALL BY NAME
SELECT game_id, tournament_id, white_id, black_id, result, round, game_date, pgn
FROM (${record_games})
JOIN (SELECT DISTINCT submission_id, round, game_date, pgn FROM game_submissions)
    USING (submission_id)
WHERE status = 'recorded'
