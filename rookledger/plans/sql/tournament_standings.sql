SELECT *, (rank() OVER best_first)::INTEGER AS classement
FROM (${tournament_points}) JOIN (${sonneborn_berger}) USING (tournament_id, player_id)
WINDOW best_first AS (PARTITION BY tournament_id ORDER BY (pts, sb_score) DESC)
