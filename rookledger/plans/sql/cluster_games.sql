FROM games
