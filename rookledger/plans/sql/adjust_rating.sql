SELECT player_id, rating AS old_rating,
    (rating + (
        SELECT coalesce(sum(delta), 0)
        FROM change_requests request
        WHERE kind = 'adjust_rating' AND request.player_id = players.player_id
    ))::INTEGER AS rating
FROM players
