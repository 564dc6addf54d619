SELECT side.*, game_date,
    (
        SELECT arg_max(listed.rating, (listed.year, listed.month))
        FROM (${monthly_ratings}) listed
        WHERE listed.player_id = side.player_id
            AND if(listed.year = year(game_date),
                listed.month <= month(game_date), listed.year < year(game_date))
    ) AS rating
FROM (${scored_sides}) side JOIN games USING (game_id)
