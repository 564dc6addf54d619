WITH standing AS (
    SELECT player_id, list_date, arg_max(pays, arrival_no) AS country
    FROM players_import
    WHERE player_id IS NOT NULL AND list_date IS NOT NULL AND pays <> ''
    GROUP BY ALL
)
SELECT own.player_id, own.list_date, previous.list_date AS previous_list_date,
    previous.country AS old_country, own.country AS new_country
FROM standing own
ASOF JOIN standing previous
    ON own.player_id = previous.player_id AND own.list_date > previous.list_date
WHERE own.country <> previous.country
