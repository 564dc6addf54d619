SELECT kind, batch_id, count() AS requests,
    min(request_id) FILTER (fault IS NOT NULL) AS faulty_request_id,
    arg_min(fault, request_id) AS reason
FROM (FROM (${judged_new_players}) UNION ALL FROM (${judged_new_tournaments}))
WHERE NOT accepted
GROUP BY ALL
