WITH ranked AS MATERIALIZED (${monthly_ranks})
SELECT player_id, name, later.rating - earlier.rating AS gain,
    earlier.rank AS rank_old, later.rank AS rank_new
FROM ranked earlier JOIN ranked later USING (player_id, name)
WHERE (earlier.year, earlier.month) < (later.year, later.month)
    AND gain >= 50 AND rank_new + 10 <= rank_old
ORDER BY gain DESC, player_id, rank_old, rank_new
