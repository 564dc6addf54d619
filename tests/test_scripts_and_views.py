"""Tests for the full report script, the named views and the CLI."""

import pytest

from rookledger import cli
from rookledger.definitions import load_sql
from rookledger.plans.loading import rebuild_tables
from rookledger.plans.maintenance import record_games
from rookledger.plans.scripts import run_query_script
from rookledger.plans.views import publish_views, register_views
from rookledger.sources import scratch
from rookledger.sources.database import Database
from tests.support import (
    assert_matches_sql,
    make_rows,
    collect_sorted_rows,
    write_tables,
)

QUERY_BY_VIEW = {
    "v_top_blitz": "blitz_list",
    "v_top_rapid": "rapid_list",
    "v_country_avg": "country_average",
    "v_player_score": "player_score",
    "v_perf_tournament": "tournament_performance",
    "v_rankings_latest": "latest_rankings",
    "v_rating_diff": "rating_diff",
    "v_rank_diff": "rank_diff",
    "v_tournament_standings": "tournament_standings",
    "v_h2h_summary": "head_to_head",
    "v_yearly_progress": "yearly_progress",
    "v_country_top": "country_leaders",
    "v_recent_form": "recent_form",
    "v_age_bucket": "age_buckets",
}


def test_archive_runs_after_latest_ratings_report_and_before_purge(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        players=make_rows("player_id name rating", (1, "Ada", 2100), (2, "Idle", 1900)),
        rankings=make_rows("player_id rating year month", (1, 2000, 2025, 6)),
    )
    run_query_script(spark, folder, folder)
    db = Database(spark, folder)
    assert collect_sorted_rows(db.table("report_top_latest_ratings")) == [
        (1, "Ada", 2000)
    ]
    assert collect_sorted_rows(
        db.table("report_archived_ratings"), "player_id", "rank"
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(db.table("report_rating_diff"), "player_id", "gain") == [
        (1, 100)
    ]
    assert db.table("report_orphan_players").isEmpty()


def test_views_match_reference_sql_with_and_without_filters(spark, messy_dir):
    assert publish_views(Database(spark, messy_dir), replace=True) == list(
        QUERY_BY_VIEW
    )
    for view, query_name in QUERY_BY_VIEW.items():
        assert_matches_sql(spark.table(view), load_sql(query_name), messy_dir)
    for view, predicate in [
        ("v_player_score", "player_id = 3"),
        ("v_recent_form", "player_id = 3"),
        ("v_rank_diff", "player_id = 3"),
        ("v_h2h_summary", "p1 = 3 AND p2 > 5"),
        ("v_tournament_standings", "tournament_id = 1"),
        ("v_tournament_standings", "player_id = 3"),
    ]:
        expected_sql = f"FROM ({load_sql(QUERY_BY_VIEW[view])}) WHERE {predicate}"
        assert_matches_sql(
            spark.sql(f"SELECT * FROM {view} WHERE {predicate}"),
            expected_sql,
            messy_dir,
        )


def test_existing_view_is_replaced_only_on_request(spark, messy_dir):
    db = Database(spark, messy_dir)
    spark.range(1).createOrReplaceTempView("v_top_blitz")
    publish_views(db, only=["v_top_blitz"])
    assert spark.table("v_top_blitz").columns == ["id"]
    publish_views(db, only=["v_top_blitz"], replace=True)
    assert spark.table("v_top_blitz").columns == ["player_id", "name", "elo_blitz"]


def test_user_view_is_preserved_and_registered_views_survive_scratch_cleanup(
    spark, messy_dir
):
    spark.range(1).createOrReplaceTempView("v_top_blitz")
    with scratch.cleaning_up():
        counts = dict(register_views(spark, messy_dir).collect())
    assert spark.table("v_top_blitz").columns == ["id"]
    assert {view: len(spark.table(view).collect()) for view in QUERY_BY_VIEW} == counts
    register_views(spark, messy_dir, replace=True)
    assert "elo_blitz" in spark.table("v_top_blitz").columns


def test_views_refresh_after_new_game_is_committed(spark, tmp_path):
    submission = {
        "submission_id": 1,
        "batch_id": 1,
        "tournament_id": 30,
        "result": "0-1",
    }
    folder = write_tables(
        tmp_path,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo")),
        registrations=make_rows("tournament_id player_id", (30, 1), (30, 2)),
        game_submissions=[submission | {"white_id": 1, "black_id": 2}],
    )
    register_views(spark, folder)
    spark.range(1).createOrReplaceTempView("v_player_score")
    record_games(spark, folder)
    assert spark.table("v_recent_form").isEmpty()
    record_games(spark, folder, folder)
    assert collect_sorted_rows(spark.sql("SELECT * FROM v_recent_form")) == [
        (1, "L"),
        (2, "W"),
    ]
    assert collect_sorted_rows(
        spark.table("v_tournament_standings"), "classement", "name"
    )[0] == (1, "Bo")
    assert spark.table("v_rankings_latest").count() == 2
    assert spark.table("v_player_score").columns == ["id"]


def test_library_views_read_from_most_recently_registered_folder(spark, folders):
    register_views(spark, folders["messy"])
    assert {
        row_count for _, row_count in register_views(spark, folders["empty"]).collect()
    } == {0}


def test_rebuild_publishes_blitz_and_rapid_views(spark, messy_dir):
    rebuild_tables(spark, messy_dir)
    for view in ("v_top_blitz", "v_top_rapid"):
        expected_sql = f"WITH players AS ({load_sql('load_players')}) {load_sql(QUERY_BY_VIEW[view])}"
        assert_matches_sql(spark.table(view), expected_sql, messy_dir)


def test_cli_passes_options_to_job(spark, messy_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        ["archive_month", messy_dir, "--as-of", "2031-02-03", "--save", output_dir]
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(output_dir), "year", "month")
    ) == {(2031, 2)}


@pytest.mark.usefixtures("spark")
def test_cli_runs_sql_against_tables_and_views(messy_dir, capsys):
    statement = (
        "SELECT count(*) AS scored FROM v_player_score JOIN players USING (player_id)"
    )
    cli.main(["sql", messy_dir, statement])
    assert "|    30|" in capsys.readouterr().out


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream_standings" in capsys.readouterr().out
