WITH sides AS (FROM (${rated_sides}) WHERE rating IS NOT NULL AND score IS NOT NULL)
SELECT *, old_rating + least(20, 700 / nb) * (score - expected) AS new_rating
FROM (
    SELECT own.player_id, year(own.game_date)::INTEGER AS year,
        month(own.game_date)::INTEGER AS month, count() AS nb, sum(own.score) AS score,
        sum(1 / (1 + 10 ** ((other.rating - own.rating) / 400))) AS expected,
        max(own.rating) AS old_rating
    FROM sides own
    JOIN sides other ON other.game_id = own.game_id AND other.player_id <> own.player_id
    GROUP BY ALL
)
