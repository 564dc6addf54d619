SELECT side.tournament_id, side.player_id, coalesce(sum(side.score * opponent.pts), 0) AS sb_score
FROM (${scored_sides}) side
JOIN (${tournament_points}) opponent
    ON opponent.tournament_id = side.tournament_id AND opponent.player_id = side.opponent_id
WHERE side.player_id IN (SELECT player_id FROM players)
GROUP BY ALL
