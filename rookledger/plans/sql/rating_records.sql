SELECT file_no, line_no, ids[1] AS player_id, dates[2] AS list_date, numbers[3] AS elo_standard,
    numbers[4] AS elo_rapid, numbers[5] AS elo_blitz
FROM (${csv_fields})
WHERE layout = 'rankings' AND raw IS NOT NULL
