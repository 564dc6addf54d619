FROM (${tournament_performance})
WHERE tournament_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY -points_par_partie, player_id) <= 10
