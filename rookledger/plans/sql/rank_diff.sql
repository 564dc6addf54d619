WITH ranked AS MATERIALIZED (${monthly_ranks})
SELECT player_id, name, month1, rank1, month2, rank2, rank1 - rank2 AS places_gagnees
FROM (SELECT player_id, year, name, month AS month1, rank AS rank1 FROM ranked)
JOIN (SELECT player_id, year, month AS month2, rank AS rank2 FROM ranked) USING (player_id, year)
WHERE month2::BIGINT - month1 = 1
