SELECT player_id, rating, year, month,
    is_current AND player_id IN (SELECT player_id FROM players) AS applied
FROM (${newest_arrivals})
