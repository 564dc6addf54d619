SELECT *,
    (SELECT count() FROM registrations WHERE tournament_id = entity_id) AS registrations_left,
    (SELECT count() FROM games WHERE tournament_id = entity_id) AS games_left
FROM (${audit_rows})
