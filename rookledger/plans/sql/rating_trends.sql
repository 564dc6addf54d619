WITH monthly AS (FROM (${monthly_ratings}) WHERE month BETWEEN 1 AND 12)
SELECT own.player_id, own.year, own.month, own.rating,
    avg(past.rating) FILTER (own.month_no - past.month_no < 12) AS mean_12m,
    max(past.rating) AS peak_rating,
    max(own.rating - past.rating) FILTER (own.month_no - past.month_no = 12) AS yearly_gain
FROM monthly own
JOIN monthly past ON past.player_id = own.player_id AND past.month_no <= own.month_no
GROUP BY ALL
