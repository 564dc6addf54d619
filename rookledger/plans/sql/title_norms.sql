WITH titles(norm, min_performance, min_opposition, opponent_floor, min_rating, held_by) AS (
    VALUES
        ('GM', 2600, 2380, 2200, 2500, ['GM']),
        ('IM', 2450, 2230, 2050, 2400, ['GM', 'IM']),
        ('WGM', 2400, 2180, 2000, 2300, ['GM', 'IM', 'WGM']),
        ('WIM', 2250, 2030, 1850, 2200, ['GM', 'IM', 'WGM', 'WIM'])
), people AS (
    SELECT player_id, name, upper(trim(title, ' ')) AS title, upper(trim(gender, ' ')) AS gender,
        nullif(upper(trim(country, ' ')), '') AS country
    FROM players
), sides AS (
    SELECT side.*,
        coalesce(start_date, min(game_date) OVER entry) AS rated_on,
        coalesce(max(game_date) OVER entry, start_date) AS achieved_on
    FROM (${scored_sides}) side
    JOIN games USING (game_id, tournament_id)
    JOIN tournaments USING (tournament_id)
    WHERE termination = 'Classique' AND score IS NOT NULL AND player_id <> opponent_id
    WINDOW entry AS (PARTITION BY tournament_id, player_id)
), described AS (
    SELECT *,
        (
            SELECT coalesce(arg_max(rating, (year, month)), 1400)
            FROM (${monthly_ratings}) listed
            WHERE listed.player_id = sides.player_id
                AND if(year = year(rated_on), month <= month(rated_on), year < year(rated_on))
        ) AS rating
    FROM sides LEFT JOIN people USING (player_id)
), results AS (
    SELECT own.player_id, own.name, norm, own.tournament_id, own.achieved_on,
        count() AS games, sum(own.score) AS score,
        (sum(other.rating) - min(other.rating) + greatest(min(other.rating), opponent_floor))
            / count() AS opposition,
        list_contains(held_by, own.title) AS held
    FROM described own
    JOIN described other ON other.game_id = own.game_id AND other.colour <> own.colour
    JOIN titles ON norm NOT LIKE 'W%' OR own.gender = 'F'
    WHERE own.name IS NOT NULL AND own.achieved_on IS NOT NULL
    GROUP BY own.player_id, own.name, own.title, own.tournament_id, own.achieved_on, norm,
        opponent_floor, held_by
    HAVING count() >= 9 AND avg(own.score) >= 0.35
        AND count() FILTER (other.title IN ('GM', 'IM', 'FM', 'WGM', 'WIM', 'WFM')) >= count() / 2
        AND count() FILTER (list_contains(held_by, other.title)) >= count() / 3
        AND count(DISTINCT other.country) FILTER (other.country IS DISTINCT FROM own.country) >= 2
), norms AS (
    SELECT *,
        opposition + if(score = games, 800, least(800, 400 * log10(score / (games - score))))
            AS performance,
        (
            SELECT max(rating)
            FROM (${monthly_ratings}) listed
            WHERE listed.player_id = results.player_id AND if(
                year = year(achieved_on), month <= month(achieved_on), year < year(achieved_on)
            )
        ) AS peak_rating
    FROM results JOIN titles USING (norm)
    WHERE opposition >= min_opposition AND performance >= min_performance
)
SELECT player_id, name, norm, tournament_id, achieved_on, games, score, opposition, performance,
    count() OVER career AS norms_so_far, (sum(games) OVER career)::BIGINT AS games_so_far,
    peak_rating,
    CASE
        WHEN held THEN 'held'
        WHEN games_so_far < 27 THEN 'needs_games'
        WHEN peak_rating >= min_rating THEN 'earned'
        ELSE 'needs_rating'
    END AS status
FROM norms
WINDOW career AS (PARTITION BY player_id, norm ORDER BY achieved_on)
