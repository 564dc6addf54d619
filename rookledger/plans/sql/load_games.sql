SELECT DISTINCT ON (game_id) ids[1] AS game_id, ids[2] AS tournament_id, NULL::INTEGER AS round,
    NULL::INTEGER AS board, ids[4] AS white_id, ids[5] AS black_id,
    if(texts[6] = '0.5-0.5', '1/2-1/2', texts[6]) AS result, texts[7] AS termination,
    dates[3] AS game_date, NULL::VARCHAR AS pgn
FROM (${csv_fields})
WHERE layout = 'games' AND game_id IS NOT NULL
ORDER BY file_no, line_no
