-- Every data line with its fields as text, and read as each type. Broken quoting gives null lists.
WITH data AS (
    SELECT file_no, line_no, layout, regexp_replace(line, '\r$', '') || ',' AS line
    FROM csv_lines
    WHERE line_no <> 1
), split AS (
    SELECT file_no, line_no, layout,
        CASE WHEN regexp_full_match(line, '(([^,"]*|"([^"]|"")*"),)+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line, '("([^"]|"")*"|[^,"]*),', 1)
        ] END AS raw
    FROM data
    WHERE line <> ','
)
SELECT *,
    [nullif(field, '') FOR field IN raw] AS texts,
    [try_cast(regexp_extract(field, '^ *([+-]?\d+) *$', 1) AS BIGINT) FOR field IN raw] AS ids,
    [try_cast(regexp_extract(field, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS INTEGER) FOR field IN raw]
        AS numbers,
    [
        if(regexp_full_match(field, ' *\d{4}-\d\d-\d\d *') AND field NOT LIKE '%0000-%',
            try_cast(field AS DATE), NULL)
        FOR field IN raw
    ] AS dates
FROM split
