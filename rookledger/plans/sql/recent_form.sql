SELECT player_id,
    left(string_agg(coalesce(outcome, 'D'), '' ORDER BY game_id DESC, colour DESC), 5)
        AS last5_results
FROM (${game_sides})
GROUP BY ALL
