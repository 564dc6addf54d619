SELECT player_id, name, elo_blitz FROM players WHERE elo_blitz IS NOT NULL
