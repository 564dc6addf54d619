SELECT player_id, players.rating AS old_rating,
    if(arrival_no IS NULL, players.rating, applied.rating) AS rating,
    arrival_no AS applied_arrival_no
FROM players LEFT JOIN (FROM (${newest_arrivals}) WHERE is_current) applied USING (player_id)
