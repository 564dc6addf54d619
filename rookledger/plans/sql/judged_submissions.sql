WITH games AS (SELECT DISTINCT submission_id AS game_id, * FROM game_submissions)
SELECT games.* EXCLUDE (game_id), verdict
FROM games JOIN (${validate_game_registrations}) USING (game_id)
