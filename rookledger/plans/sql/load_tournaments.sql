SELECT DISTINCT ON (tournament_id) ids[1] AS tournament_id, texts[2] AS name,
    dates[5] AS start_date, dates[6] AS end_date, texts[3] AS location, texts[4] AS category
FROM (${csv_fields})
WHERE layout = 'tournaments' AND tournament_id IS NOT NULL
ORDER BY file_no, line_no
