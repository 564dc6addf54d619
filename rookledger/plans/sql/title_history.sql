WITH standing AS (
    SELECT DISTINCT ON (player_id, list_date) player_id, list_date, nullif(titre, '') AS title
    FROM players_import
    WHERE player_id IS NOT NULL AND list_date IS NOT NULL
    ORDER BY arrival_no DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY list_date)
        - row_number() OVER (PARTITION BY player_id, title ORDER BY list_date) AS island
    FROM standing
)
SELECT player_id, min(list_date) AS valid_from,
    lead(min(list_date)) OVER (PARTITION BY player_id ORDER BY min(list_date)) AS valid_to,
    title, count() AS lists
FROM islands
GROUP BY player_id, title, island
