FROM registrations
ANTI JOIN (FROM change_requests WHERE kind = 'withdraw') USING (tournament_id, player_id)
