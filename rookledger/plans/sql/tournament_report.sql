WITH entrants AS (
    SELECT tournament_id, player_id, count() FILTER (fee_paid) AS payments
    FROM registrations
    WHERE player_id IS NOT NULL
    GROUP BY ALL
), appearances AS (
    SELECT tournament_id, player_id, count() AS sides FROM (${game_sides}) GROUP BY ALL
), fields AS (
    SELECT tournament_id, count() AS entrants, count() FILTER (payments = 0) AS unpaid,
        count() FILTER (sides IS NULL) AS absent, avg(rating) AS elo_moyen
    FROM entrants
    LEFT JOIN appearances USING (tournament_id, player_id)
    LEFT JOIN players USING (player_id)
    GROUP BY ALL
), played AS (
    SELECT tournament_id, count() AS nb_games,
        count() FILTER (result IN ('1/2-1/2', '0.5-0.5')) AS draws
    FROM games
    GROUP BY ALL
), winners AS (
    SELECT tournament_id, min(player_id) AS winner_id, max(pts) AS winner_pts
    FROM (${tournament_standings})
    WHERE classement = 1
    GROUP BY ALL
)
SELECT tournament_id, name, coalesce(entrants, 0) AS entrants, coalesce(unpaid, 0) AS unpaid,
    coalesce(absent, 0) AS absent, elo_moyen, coalesce(nb_games, 0) AS nb_games,
    coalesce(draws, 0) AS draws, winner_id, winner_pts
FROM tournaments
LEFT JOIN fields USING (tournament_id)
LEFT JOIN played USING (tournament_id)
LEFT JOIN winners USING (tournament_id)
