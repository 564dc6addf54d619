WITH fields AS (${csv_fields}), offered AS (
    SELECT layout, ids[2] AS row_id, file_no, line_no,
        [texts[3], texts[4], texts[5], texts[6], numbers[8]::VARCHAR, numbers[9]::VARCHAR,
            numbers[10]::VARCHAR, numbers[11]::VARCHAR] AS stored
    FROM fields WHERE layout = 'players' AND texts[3] IS NOT NULL
    UNION ALL
    SELECT layout, ids[1], file_no, line_no,
        [texts[2], texts[3], texts[4], dates[5]::VARCHAR, dates[6]::VARCHAR]
    FROM fields WHERE layout = 'tournaments'
    UNION ALL
    SELECT layout, ids[1], file_no, line_no,
        [ids[2]::VARCHAR, dates[3]::VARCHAR, ids[4]::VARCHAR, ids[5]::VARCHAR,
            if(texts[6] = '0.5-0.5', '1/2-1/2', texts[6]), texts[7]]
    FROM fields WHERE layout = 'games'
)
SELECT layout AS table_name, row_id, file_no, line_no,
    count() OVER (PARTITION BY layout, row_id) AS candidates,
    count() OVER (PARTITION BY layout, row_id)
        - count() OVER (PARTITION BY layout, row_id, stored) AS overruled
FROM offered
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY layout, row_id ORDER BY file_no DESC, line_no) = 1
