SELECT player_id, name, year1, month1, rating1, year2, month2, rating2, rating2 - rating1 AS gain
FROM players
JOIN (SELECT player_id, year, month, rating FROM rankings)
    earlier(player_id, year1, month1, rating1) USING (player_id)
JOIN (SELECT player_id, year, month, rating FROM rankings)
    later(player_id, year2, month2, rating2) USING (player_id)
WHERE if(year1 = year2, month1 < month2, year1 < year2)
