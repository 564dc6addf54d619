SELECT 'v_top_blitz' AS view_name, count() AS nb FROM (${blitz_list})
UNION ALL SELECT 'v_top_rapid', count() FROM (${rapid_list})
UNION ALL SELECT 'v_country_avg', count() FROM (${country_average})
UNION ALL SELECT 'v_player_score', count() FROM (${player_score})
UNION ALL SELECT 'v_perf_tournament', count() FROM (${tournament_performance})
UNION ALL SELECT 'v_rankings_latest', count() FROM (${latest_rankings})
UNION ALL SELECT 'v_rating_diff', count() FROM (${rating_diff})
UNION ALL SELECT 'v_rank_diff', count() FROM (${rank_diff})
UNION ALL SELECT 'v_tournament_standings', count() FROM (${tournament_standings})
UNION ALL SELECT 'v_h2h_summary', count() FROM (${head_to_head})
UNION ALL SELECT 'v_yearly_progress', count() FROM (${yearly_progress})
UNION ALL SELECT 'v_country_top', count() FROM (${country_leaders})
UNION ALL SELECT 'v_recent_form', count() FROM (${recent_form})
UNION ALL SELECT 'v_age_bucket', count() FROM (${age_buckets})
