WITH entrants AS (SELECT tournament_id, list(player_id) AS ids FROM registrations GROUP BY ALL)
SELECT game_id, tournament_id, white_id, black_id,
    CASE
        WHEN list_contains(ids, white_id) AND list_contains(ids, black_id) THEN 'accepted'
        WHEN list_contains(ids, black_id) THEN 'white_unregistered'
        WHEN list_contains(ids, white_id) THEN 'black_unregistered'
        ELSE 'both_unregistered'
    END AS verdict
FROM games LEFT JOIN entrants USING (tournament_id)
