SELECT game_id, min(game_id) OVER same_moves AS first_game_id, count() OVER same_moves AS copies
FROM (SELECT game_id, trim(regexp_replace(pgn, '[ \t\r\n]+', ' ', 'g'), ' ') AS moves FROM games)
WHERE moves <> ''
WINDOW same_moves AS (PARTITION BY moves)
QUALIFY copies > 1
