WITH added AS (FROM (${judged_new_tournaments}) WHERE accepted),
    in_use AS (SELECT tournament_id FROM tournaments UNION ALL SELECT tournament_id FROM added)
SELECT *, false AS is_new FROM tournaments
UNION ALL
SELECT
    coalesce(
        tournament_id,
        (SELECT coalesce(max(tournament_id), 0) FROM in_use)
            + row_number() OVER (PARTITION BY tournament_id ORDER BY request_id)
    ),
    name, start_date, end_date, city, country, true
FROM added
