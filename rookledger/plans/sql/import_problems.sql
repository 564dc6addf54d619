WITH lines AS (
    FROM (${csv_fields})
    -- A letter per field: id, number, date or text.
    JOIN (
        VALUES ('players', 'nittttnnnnn'), ('rankings', 'idnnn'), ('tournaments', 'itttdd'),
            ('registrations', 'iidnnn'), ('games', 'iidiitt')
    ) layouts(layout, kinds) USING (layout)
)
SELECT file_no, line_no, 0 AS field_no, layout,
    CASE
        WHEN raw IS NULL THEN 'broken_quoting'
        WHEN len(raw) < len(kinds) THEN 'too_few_fields'
        ELSE 'too_many_fields'
    END AS problem,
    NULL::VARCHAR AS raw_value
FROM lines
WHERE len(raw) IS DISTINCT FROM len(kinds)
UNION ALL
SELECT file_no, line_no, i::INTEGER, layout, 'unreadable_value', raw[i]
FROM (SELECT *, generate_subscripts(raw, 1) AS i FROM lines)
WHERE raw[i] <> ''
    AND MAP {'i': ids[i] IS NULL, 'n': numbers[i] IS NULL, 'd': dates[i] IS NULL}[kinds[i]]
