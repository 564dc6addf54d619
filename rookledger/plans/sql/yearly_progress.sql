SELECT player_id, year, max(rating) AS best_rating, min(rating) AS lowest_rating,
    best_rating - lowest_rating AS delta
FROM rankings
GROUP BY player_id, year
