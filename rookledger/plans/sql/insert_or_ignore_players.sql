SELECT *, false AS is_new FROM players
UNION ALL BY NAME
SELECT * EXCLUDE (list_date, arrival_no), true AS is_new
FROM (${listed_players}) ANTI JOIN players USING (player_id)
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY player_id)
