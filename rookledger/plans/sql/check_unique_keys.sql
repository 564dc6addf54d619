SELECT 'registrations' AS table_name, tournament_id, player_id,
    NULL::INTEGER AS year, NULL::INTEGER AS month, count() AS nb,
    count(DISTINCT (registration_date, start_no, bye, fee_paid)) AS versions
FROM registrations
GROUP BY tournament_id, player_id
HAVING count() > 1
UNION ALL
SELECT 'rankings', NULL, player_id, year, month, count(),
    count(DISTINCT (rating, elo_rapid, elo_blitz))
FROM rankings
GROUP BY player_id, year, month
HAVING count() > 1
