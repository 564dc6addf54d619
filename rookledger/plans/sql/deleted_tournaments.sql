SELECT tournament_id
FROM tournaments
SEMI JOIN (FROM change_requests WHERE kind = 'delete_tournament') USING (tournament_id)
