WITH ranked AS (
    SELECT monthly.*, name,
        (row_number() OVER (PARTITION BY month_no ORDER BY monthly.rating DESC, player_id))::INTEGER
            AS rank
    FROM (${monthly_ratings}) monthly JOIN players USING (player_id)
    WHERE month BETWEEN 1 AND 12
)
SELECT later.year, later.month, player_id, name, later.rating - earlier.rating AS gain,
    earlier.rank AS rank_old, later.rank AS rank_new
FROM ranked earlier JOIN ranked later USING (player_id, name)
WHERE later.month_no = earlier.month_no + 1
QUALIFY row_number() OVER (PARTITION BY later.month_no ORDER BY gain DESC, player_id) <= 10
