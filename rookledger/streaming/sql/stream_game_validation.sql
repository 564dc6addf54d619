SELECT submission_id, tournament_id, white_id, black_id, verdict FROM (${judged_submissions})
