WITH all_players AS MATERIALIZED (${add_players}),
    all_tournaments AS MATERIALIZED (${add_tournaments})
FROM (
    WITH players AS (FROM all_players), tournaments AS (FROM all_tournaments),
        all_entries AS MATERIALIZED (${seed_top_players})
    FROM (
        WITH registrations AS (FROM all_entries),
            recorded AS MATERIALIZED (FROM (${record_games}) WHERE status = 'recorded')
        SELECT 1, 'players', count() FILTER (is_new), count() FROM players
        UNION ALL
        SELECT 2, 'tournaments', count() FILTER (is_new), count() FROM tournaments
        UNION ALL
        SELECT 3, 'registrations', count() FILTER (is_new), count() FROM registrations
        UNION ALL
        SELECT 4, 'games', count(), count() + (SELECT count() FROM games) FROM recorded
        UNION ALL
        SELECT 4, 'rankings', count(), count() + (SELECT count() FROM rankings)
        FROM (${archive_month}) WHERE EXISTS (FROM recorded)
        UNION ALL
        SELECT 5, 'players', count() FILTER (rating <> old_rating), count() FROM (${adjust_rating})
        UNION ALL
        SELECT 6, 'registrations', (SELECT count() FROM registrations) - count(), count()
        FROM (${withdraw_registration})
        UNION ALL
        SELECT 7, 'tournaments', count(), (SELECT count() FROM tournaments) - count()
        FROM (${deleted_tournaments})
        UNION ALL
        SELECT 7, 'deletions_log', count(), count() + (SELECT count() FROM deletions_log)
        FROM (${deleted_tournaments})
    )
) steps(step, table_name, rows_changed, rows_after)
