WITH recorded AS MATERIALIZED (${add_games})
SELECT moment, lookup, tournament_id, player_id, opponent_id, name, pts, sb_score, classement,
    wins, draws, losses, last5_results
FROM (
    SELECT 'before' AS moment, * FROM (${lookup_answers})
    UNION ALL
    SELECT 'after', * FROM (WITH games AS (FROM recorded) FROM (${lookup_answers}))
)
