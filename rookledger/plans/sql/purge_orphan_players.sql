WITH used AS (SELECT player_id FROM rankings UNION ALL FROM (${active_player_ids}))
SELECT player_id, name, NOT EXISTS (FROM used WHERE used.player_id IS NULL) AS deleted
FROM players ANTI JOIN used USING (player_id)
