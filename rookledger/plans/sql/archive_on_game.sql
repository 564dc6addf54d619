FROM (${archive_month}) WHERE EXISTS (FROM (${record_games}) WHERE status = 'recorded')
UNION ALL BY NAME
FROM rankings WHERE year = 2025 AND month = 7
