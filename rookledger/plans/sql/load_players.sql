SELECT DISTINCT ON (player_id) ids[2] AS player_id, texts[3] AS name, texts[4] AS title,
    texts[6] AS country, numbers[9] AS rating, numbers[10] AS elo_rapid, numbers[11] AS elo_blitz,
    numbers[8] AS birth_year, texts[5] AS gender, NULL::DATE AS join_date
FROM (${csv_fields})
WHERE layout = 'players' AND player_id IS NOT NULL AND name IS NOT NULL
ORDER BY file_no, line_no
