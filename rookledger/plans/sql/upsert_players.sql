WITH newest AS (
    SELECT DISTINCT ON (player_id) * EXCLUDE (list_date, arrival_no)
    FROM (${listed_players})
    WHERE list_date IS NOT NULL
    ORDER BY list_date DESC, arrival_no DESC
), updated AS (
    SELECT newest.*, join_date FROM newest JOIN players USING (player_id) EXCEPT FROM players
)
SELECT *, 'updated' AS change FROM updated
UNION ALL SELECT *, NULL, 'inserted' FROM newest ANTI JOIN players USING (player_id)
UNION ALL SELECT *, 'unchanged' FROM players ANTI JOIN updated USING (player_id)
