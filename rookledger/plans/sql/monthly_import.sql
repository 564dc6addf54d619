SELECT player_id, name, country, if(is_current, newest.rating, known.rating) AS rating, is_new,
    (SELECT count() FROM (${dated_arrivals}) added WHERE added.player_id = known.player_id)
        AS history_added
FROM (${insert_or_ignore_players}) known LEFT JOIN (${newest_arrivals}) newest USING (player_id)
