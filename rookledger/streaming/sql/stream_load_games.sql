SELECT * EXCLUDE (round, board, pgn) FROM (${load_games})
