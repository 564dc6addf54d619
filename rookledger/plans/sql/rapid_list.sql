SELECT player_id, name, elo_rapid FROM players WHERE elo_rapid IS NOT NULL
