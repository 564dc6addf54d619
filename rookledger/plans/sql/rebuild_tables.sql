WITH stored(table_name, rows_stored) AS (
    SELECT 'players', count() FROM (${load_players})
    UNION ALL SELECT 'rankings', count() FROM (${load_rankings})
    UNION ALL SELECT 'tournaments', count() FROM (${load_tournaments})
    UNION ALL SELECT 'registrations', count() FROM (${load_registrations})
    UNION ALL SELECT 'games', count() FROM (${load_games})
), sizes AS (
    SELECT table_name,
        (SELECT count(DISTINCT file_no) FROM csv_lines WHERE layout = table_name) AS files,
        (SELECT count() FROM (${csv_fields}) WHERE layout = table_name) AS data_lines,
        rows_stored
    FROM stored
)
SELECT *, data_lines - rows_stored AS rows_skipped FROM sizes
