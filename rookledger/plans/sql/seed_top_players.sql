SELECT *, false AS is_new FROM registrations
UNION ALL
SELECT tournament_id, unnest(seeds), NULL, generate_subscripts(seeds, 1)::INTEGER, 0, true, true
FROM (
    SELECT DISTINCT tournament_id,
        (SELECT list(player_id ORDER BY rating DESC NULLS LAST, player_id)[:8] FROM players)
            AS seeds
    FROM change_requests
    WHERE kind = 'enter_top_players' AND tournament_id IS NOT NULL
)
