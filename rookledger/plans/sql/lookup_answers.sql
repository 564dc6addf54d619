SELECT 'standings' AS lookup, * FROM (${tournament_standings}) WHERE tournament_id = 1
UNION ALL BY NAME
SELECT 'score' AS lookup, * FROM (${player_score}) WHERE player_id = 119
UNION ALL BY NAME
SELECT 'form' AS lookup, player_id, name, last5_results
FROM (${recent_form}) JOIN players USING (player_id)
WHERE player_id = 119
UNION ALL BY NAME
SELECT 'pair' AS lookup, p1 AS player_id, p2 AS opponent_id, win_p1 AS wins, draws, win_p2 AS losses
FROM (${head_to_head})
WHERE p1 = 119 AND p2 = 190
