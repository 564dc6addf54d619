SELECT player_id, rating, elo_rapid, elo_blitz, month, year
FROM rankings own
ANTI JOIN rankings later
    ON later.player_id = own.player_id
    AND if(later.year = own.year, later.month > own.month, later.year > own.year)
