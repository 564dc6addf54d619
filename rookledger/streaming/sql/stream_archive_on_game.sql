SELECT player_id, rating, rank, true AS is_new FROM (${archive_month}) WHERE EXISTS (FROM games)
UNION ALL
SELECT player_id, rating, NULL, false FROM rankings WHERE year = 2025 AND month = 7
