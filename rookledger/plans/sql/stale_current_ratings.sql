WITH newest AS (
    FROM rankings
    WHERE year IS NOT NULL AND month IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY player_id ORDER BY year DESC, month DESC) = 1
)
SELECT player_id, players.rating, year, month, max(newest.rating) AS history_rating
FROM players JOIN newest USING (player_id)
GROUP BY ALL
HAVING bool_and(players.rating IS DISTINCT FROM newest.rating)
