SELECT ids[1] AS tournament_id, ids[2] AS player_id, dates[3] AS registration_date,
    numbers[4] AS start_no, numbers[5] AS bye, numbers[6] <> 0 AS fee_paid
FROM (${csv_fields})
WHERE layout = 'registrations' AND raw IS NOT NULL
