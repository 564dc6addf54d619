"""Tests for the table state that maintenance jobs persist, including after failures and reruns."""

from datetime import UTC, date, datetime

import pytest

from rookledger.catalog import discover_jobs
from rookledger.definitions import load_sql
from rookledger.operators.rules import UnregisteredPlayerError
from rookledger.plans import loading, maintenance, quality
from rookledger.schemas import RECORD_SCHEMAS
from rookledger.sources.database import Database, read_table
from tests.messy_federation import generate_messy_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    make_rows,
    collect_sorted_rows,
    write_tables,
)

STORED_TABLES = [*RECORD_SCHEMAS, "deletions_log"]

# Tables that each job modifies when run on the messy federation dataset.
CHANGED_TABLES_BY_JOB = {
    "add_players": {"players"},
    "add_tournaments": {"tournaments"},
    "seed_top_players": {"registrations"},
    "adjust_rating": {"players"},
    "withdraw_registration": {"registrations"},
    "delete_tournament": {"tournaments", "deletions_log"},
    "cascade_delete": set(STORED_TABLES),
    "record_games": {"games", "rankings"},
    "archive_month": {"rankings"},
    "upsert_players": {"players"},
    "merge_rankings": {"rankings"},
    "sync_current_rating": {"players", "rankings"},
    "monthly_import": {"players", "rankings"},
    "apply_change_script": set(STORED_TABLES),
    "rebuild_tables": set(RECORD_SCHEMAS),
}

RATING_UPDATE_SQL_TEMPLATE = """
    SELECT players.* REPLACE (job.rating AS rating) FROM players JOIN ({}) job USING (player_id)
"""
ARRIVALS_SQL = f"SELECT * EXCLUDE (arrival_no) FROM ({load_sql('dated_arrivals')})"


def snapshot_tables(spark, data_dir):
    return {
        name: collect_sorted_rows(read_table(spark, data_dir, name))
        for name in STORED_TABLES
    }


@pytest.mark.parametrize("name", CHANGED_TABLES_BY_JOB)
def test_job_is_atomic_and_idempotent(spark, tmp_path, stop_at_commit, name):
    data_dir = write_tables(tmp_path, files=3, **generate_messy_tables(seed=1))
    before = snapshot_tables(spark, data_dir)

    stop_at_commit[data_dir] = "before"
    with pytest.raises(OSError, match="stopped"):
        discover_jobs()[name](spark, data_dir, data_dir)
    assert snapshot_tables(spark, data_dir) == before

    discover_jobs()[name](spark, data_dir, data_dir)
    after = snapshot_tables(spark, data_dir)
    assert {
        table for table in STORED_TABLES if after[table] != before[table]
    } == CHANGED_TABLES_BY_JOB[name]

    discover_jobs()[name](spark, data_dir, data_dir)
    assert snapshot_tables(spark, data_dir) == after


@pytest.mark.parametrize(
    ("name", "table", "statement"),
    [
        ("add_players", "players", "SELECT * EXCLUDE (is_new) FROM ({})"),
        ("add_tournaments", "tournaments", "SELECT * EXCLUDE (is_new) FROM ({})"),
        ("seed_top_players", "registrations", "SELECT * EXCLUDE (is_new) FROM ({})"),
        ("merge_rankings", "rankings", "SELECT * EXCLUDE (is_new) FROM ({})"),
        ("upsert_players", "players", "SELECT * EXCLUDE (change) FROM ({})"),
        ("adjust_rating", "players", RATING_UPDATE_SQL_TEMPLATE),
        ("sync_current_rating", "players", RATING_UPDATE_SQL_TEMPLATE),
        ("sync_current_rating", "rankings", f"FROM rankings UNION ALL {ARRIVALS_SQL}"),
        (
            "monthly_import",
            "rankings",
            f"FROM rankings UNION ALL {ARRIVALS_SQL} SEMI JOIN ({{}}) USING (player_id)",
        ),
        ("cascade_delete", "games", "FROM games ANTI JOIN ({}) USING (game_id)"),
    ],
    ids=lambda value: value if value.isidentifier() else "",
)
def test_stored_table_matches_sql_definition(
    spark, messy_dir, tmp_path, name, table, statement
):
    discover_jobs()[name](spark, messy_dir, str(tmp_path))
    stored_df = read_table(spark, str(tmp_path), table).drop("rank")
    assert_matches_sql(stored_df, statement.format(load_sql(name)), messy_dir)


def test_feed_is_applied_incrementally(spark, tmp_path):
    columns = "request_id batch_id kind player_id delta"
    data_dir = write_tables(
        tmp_path,
        players=make_rows("player_id name rating", (1, "Ada", 2000)),
        change_requests=make_rows(columns, (5, 1, "adjust_rating", 1, 10)),
    )
    assert collect_sorted_rows(
        maintenance.adjust_rating(spark, data_dir, data_dir)
    ) == [(1, 2000, 2010)]
    append_parquet_file(
        data_dir, "change_requests", make_rows(columns, (2, 2, "adjust_rating", 1, 7))
    )
    assert collect_sorted_rows(
        maintenance.adjust_rating(spark, data_dir, data_dir)
    ) == [(1, 2010, 2017)]


def test_later_run_continues_game_id_sequence_and_archives_its_month(spark, tmp_path):
    columns = "submission_id batch_id tournament_id white_id black_id"
    data_dir = write_tables(
        tmp_path,
        players=make_rows("player_id name rating", (1, "Ada", 2000), (2, "Bo", 2100)),
        registrations=make_rows("tournament_id player_id", (30, 1), (30, 2)),
        game_submissions=make_rows(
            columns, (1, 1, 30, 1, 2), (2, 2, 30, 2, 1), (3, 2, 30, 2, 9)
        ),
    )
    maintenance.record_games(spark, data_dir, data_dir)
    append_parquet_file(
        data_dir,
        "game_submissions",
        make_rows(columns, (1, 1, 30, 1, 2), (4, 3, 30, 2, 1)),
    )
    log_df = maintenance.record_games(
        spark, data_dir, data_dir, datetime(2025, 8, 3, tzinfo=UTC)
    )
    assert collect_sorted_rows(log_df, "submission_id", "status", "game_id") == [
        (1, "recorded", 1),
        (2, "batch_aborted", None),
        (3, "unregistered", None),
        (4, "recorded", 2),
    ]
    history = collect_sorted_rows(
        read_table(spark, data_dir, "rankings"), "month", "rank", "player_id"
    )
    assert history == [(7, 1, 2), (7, 2, 1), (8, 1, 2), (8, 2, 1)]


def test_failed_game_batch_stays_aborted_across_runs(spark, tmp_path):
    columns = "submission_id batch_id tournament_id white_id black_id"
    data_dir = write_tables(
        tmp_path, registrations=make_rows("tournament_id player_id", (30, 1), (30, 2))
    )
    for submissions in (
        [(1, 5, 30, 1, 9), (2, 6, 30, 1, 2)],
        [(3, 5, 30, 1, 2), (4, 6, 30, 9, 2)],
        [(5, 6, 30, 2, 1)],
    ):
        append_parquet_file(
            data_dir, "game_submissions", make_rows(columns, *submissions)
        )
        log_df = maintenance.record_games(spark, data_dir, data_dir)
    statuses = [
        "unregistered",
        "recorded",
        "batch_aborted",
        "unregistered",
        "batch_aborted",
    ]
    assert collect_sorted_rows(log_df, "submission_id", "status") == list(
        enumerate(statuses, 1)
    )
    assert collect_sorted_rows(
        read_table(spark, data_dir, "games"), "game_id", "white_id"
    ) == [(1, 1)]


@pytest.mark.parametrize("subject", ["player", "tournament"])
def test_failed_batches_and_requested_ids_persist_across_runs(spark, tmp_path, subject):
    kind = f"add_{subject}"
    key = f"{subject}_id"
    table = f"{subject}s"
    data_dir = write_tables(tmp_path, **{table: [{key: 1, "name": "Stored"}]})

    def append_requests(*rows):
        requests = [(*row, kind, "New") for row in rows]
        append_parquet_file(
            data_dir,
            "change_requests",
            make_rows(f"request_id batch_id {key} kind name", *requests),
        )

    append_requests((1, 5, 1), (2, 5, 20))
    discover_jobs()[f"{kind}s"](spark, data_dir, data_dir)
    append_requests((3, 5, 30), (4, 6, 20), (5, 6, 40), (6, 7, 50))
    expected_rejections = [
        (kind, 5, 3, 1, "id_taken"),
        (kind, 6, 2, 4, "id_requested_before"),
    ]
    assert (
        collect_sorted_rows(maintenance.rejected_batches(spark, data_dir))
        == expected_rejections
    )
    discover_jobs()[f"{kind}s"](spark, data_dir, data_dir)
    assert collect_sorted_rows(read_table(spark, data_dir, table), key) == [(1,), (50,)]
    assert (
        collect_sorted_rows(maintenance.rejected_batches(spark, data_dir))
        == expected_rejections
    )


def test_rejected_batches_are_still_reported_after_adding_players(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_messy_tables(seed=1))
    rejections_before = collect_sorted_rows(
        maintenance.rejected_batches(spark, data_dir)
    )
    maintenance.add_players(spark, data_dir, data_dir)
    assert (
        collect_sorted_rows(maintenance.rejected_batches(spark, data_dir))
        == rejections_before
        != []
    )


def test_cascade_delete_adds_no_foreign_key_violations(spark, messy_dir, tmp_path):
    maintenance.cascade_delete(spark, messy_dir, str(tmp_path))
    before, after = (
        set(
            collect_sorted_rows(
                quality.check_foreign_keys(spark, data_dir),
                "relationship",
                "missing_id",
            )
        )
        for data_dir in (messy_dir, str(tmp_path))
    )
    assert after <= before


@pytest.mark.parametrize(("black_id", "remaining"), [(9, [1, 2]), (None, [1, 2, 3])])
def test_orphans_are_purged_only_if_no_foreign_key_is_null(
    spark, tmp_path, black_id, remaining
):
    data_dir = write_tables(
        tmp_path,
        players=make_rows(
            "player_id name", (1, "Rated"), (2, "Active"), (3, "Entered")
        ),
        rankings=make_rows("player_id", (1,)),
        games=make_rows("game_id white_id black_id", (1, 2, black_id)),
        registrations=make_rows("tournament_id player_id", (1, 3)),
    )
    orphans_df = maintenance.purge_orphan_players(spark, data_dir, data_dir)
    assert collect_sorted_rows(orphans_df) == [(3, "Entered", black_id is not None)]
    players = read_table(spark, data_dir, "players").collect()
    assert sorted(player.player_id for player in players) == remaining


def test_strict_validation_fails_before_any_write(spark, messy_dir, tmp_path):
    with pytest.raises(UnregisteredPlayerError, match="unregistered"):
        quality.validate_game_registrations(
            spark, messy_dir, str(tmp_path), strict=True
        )
    assert list(tmp_path.iterdir()) == []


def test_strict_validation_accepts_registered_games_unchanged(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        games=make_rows(
            "game_id tournament_id white_id black_id pgn", (1, 30, 1, 2, "1. e4")
        ),
        registrations=make_rows("tournament_id player_id", (30, 1), (30, 2), (30, 2)),
    )
    quality.validate_game_registrations(spark, data_dir, data_dir, strict=True)
    db = Database(spark, data_dir)
    assert collect_sorted_rows(db.table("accepted_games")) == collect_sorted_rows(
        db.table("games")
    )
    assert db.table("quarantined_games").isEmpty()


def test_rating_import_is_deferred_until_player_exists(spark, tmp_path):
    rating_rows = make_rows(
        "arrival_no player_id list_date elo_standard", (1, 7, date(2025, 6, 1), 1850)
    )
    data_dir = write_tables(tmp_path, rankings_import=rating_rows)
    assert (
        collect_sorted_rows(maintenance.monthly_import(spark, data_dir, data_dir)) == []
    )
    append_parquet_file(
        data_dir, "players_import", make_rows("arrival_no player_id nom", (1, 7, "Ada"))
    )
    imported_df = maintenance.monthly_import(spark, data_dir, data_dir)
    assert collect_sorted_rows(imported_df) == [(7, "Ada", None, 1850, True, 1)]


def test_requests_are_reapplied_after_rebuild(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        csv_lines=make_rows(
            "file_no line_no layout line", (1, 2, "players", "0,1,Ada,,,,,,2000")
        ),
        change_requests=make_rows(
            "request_id kind player_id delta", (1, "adjust_rating", 1, 10)
        ),
    )
    for _ in range(2):
        loading.rebuild_tables(spark, data_dir, data_dir)
        assert collect_sorted_rows(
            maintenance.adjust_rating(spark, data_dir, data_dir)
        ) == [(1, 2000, 2010)]


def test_accepts_request_dataframe_with_only_required_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    requests_df = spark.sql(
        "SELECT 1 AS request_id, 1 AS batch_id, 'add_player' AS kind, 7 AS player_id, 'Ada' AS name"
    )
    with maintenance.changing(spark, data_dir, data_dir) as (federation, _):
        federation.add_players(requests_df)
        federation.archive_month()
    assert collect_sorted_rows(
        read_table(spark, data_dir, "rankings"), "player_id", "rank"
    ) == [(7, 1)]
