SELECT player_id, year, month, max(rating) AS rating, year::BIGINT * 12 + month AS month_no
FROM rankings
WHERE player_id IS NOT NULL AND rating IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY player_id, year, month
