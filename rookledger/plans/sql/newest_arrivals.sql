SELECT DISTINCT ON (player_id) player_id, rating, year, month, arrival_no,
    NOT EXISTS (
        FROM rankings stored
        WHERE stored.player_id = own.player_id
            AND if(stored.year = own.year, stored.month > own.month, stored.year > own.year)
    ) AS is_current
FROM (${dated_arrivals}) own
ORDER BY year DESC, month DESC, arrival_no DESC
