SELECT player_id AS p1, opponent_id AS p2,
    count() FILTER (outcome = 'W' AND player_id < opponent_id) AS win_p1,
    if(count(result) > 0, count() FILTER (outcome = 'D'), NULL) AS draws,
    count() FILTER (outcome = 'L' AND player_id < opponent_id) AS win_p2
FROM (${game_sides}) JOIN games USING (game_id)
WHERE player_id < opponent_id OR (player_id = opponent_id AND colour = 'white')
GROUP BY ALL
