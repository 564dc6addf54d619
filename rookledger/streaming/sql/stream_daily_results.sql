SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, count() AS nb,
    count() FILTER (result = '1-0') AS white_wins,
    count() FILTER (result = '0-1') AS black_wins,
    count() FILTER (result IN ('1/2-1/2', '0.5-0.5')) AS draws,
    nb - white_wins - black_wins - draws AS other_results
FROM (SELECT DISTINCT * FROM game_submissions)
GROUP BY submitted_on
