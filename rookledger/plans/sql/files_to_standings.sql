WITH players AS (${load_players}), games AS (${load_games}) FROM (${tournament_standings})
