SELECT player_id, rating, elo_rapid, elo_blitz, month, year, false AS is_new FROM rankings
UNION ALL
SELECT * EXCLUDE (arrival_no), true
FROM (${dated_arrivals})
SEMI JOIN players USING (player_id)
ANTI JOIN rankings USING (player_id, year, month)
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY player_id, year, month)
