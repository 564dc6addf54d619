WITH sides AS (${rated_sides})
SELECT game_id, white.player_id AS white_id, black.player_id AS black_id,
    white.rating AS white_rating, black.rating AS black_rating,
    (white.rating::BIGINT - black.rating) * coalesce(white.score - black.score, 0) < 0 AS upset
FROM sides white JOIN sides black USING (game_id)
WHERE white.colour = 'white' AND black.colour = 'black'
