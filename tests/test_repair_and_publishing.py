"""Tests for repairs, load lineage, rating lists and live views against hand-computed results."""

from collections import Counter
from datetime import date

import pytest

from rookledger.plans.history import federation_membership, publish_rating_lists
from rookledger.plans.loading import load_in_given_order
from rookledger.plans.repair import enforce_constraints
from rookledger.plans.views import live_views, publish_views
from rookledger.sources import scratch
from rookledger.sources.database import Database, read_table
from tests.support import make_rows, collect_sorted_rows, write_tables


def test_repair_is_atomic_and_retains_quarantined_rows(spark, tmp_path, stop_at_commit):
    data_dir = write_tables(
        tmp_path,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo"), (3, "Cy")),
        tournaments=make_rows("tournament_id", (30,)),
        registrations=make_rows(
            "tournament_id player_id", (30, 1), (30, 1), (30, 2), (30, 3)
        ),
        games=make_rows(
            "game_id tournament_id white_id black_id result pgn",
            (1, 30, 1, 2, "0.5-0.5", None),
            (2, 30, 3, 3, "1-0", "1. e4"),
        ),
    )
    stop_at_commit[data_dir] = "before"
    with pytest.raises(OSError, match="stopped"):
        enforce_constraints(spark, data_dir, data_dir)
    assert read_table(spark, data_dir, "games").count() == 2

    assert collect_sorted_rows(
        enforce_constraints(spark, data_dir, data_dir), "table_name", "reason"
    ) == [
        ("games", "self_play"),
        ("players", "purged"),
        ("registrations", "duplicate_key"),
        ("registrations", "purged"),
    ]
    assert enforce_constraints(spark, data_dir, data_dir).isEmpty()
    games_df, removed_df = Database(spark, data_dir).tables("games", "removed_games")
    assert collect_sorted_rows(games_df, "game_id", "result") == [(1, "1/2-1/2")]
    assert collect_sorted_rows(removed_df, "game_id", "pgn", "reason") == [
        (2, "1. e4", "self_play")
    ]


def test_row_lineage_follows_explicit_file_order(spark, tmp_path):
    (tmp_path / "games").mkdir()
    results = {"a.csv": "1-0", "b.csv": "0.5-0.5", "c.csv": "1/2-1/2"}
    for name, result in results.items():
        (tmp_path / "games" / name).write_text(
            f"header\n7,30,2025-01-02,1,2,{result},Blitz\n"
        )
    db_dir = str(tmp_path / "db")
    files = ["games/b.csv", "games/a.csv", "games/c.csv"]
    lineage_df = load_in_given_order(spark, str(tmp_path), db_dir, files)
    assert collect_sorted_rows(lineage_df) == [("games", 7, 1, 2, 3, 1)]
    assert collect_sorted_rows(read_table(spark, db_dir, "games"), "result") == [
        ("1/2-1/2",)
    ]


def test_layouts_without_explicit_file_order_load_newest_first(spark, tmp_path):
    lines = {"games/1.csv": "7,30,,1,2,1-0", "games/2.csv": "7,30,,1,2,0-1"}
    for name, line in (
        lines | {"players/a.csv": "0,1,Ada", "players/b.csv": "0,1,Bo"}
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"header\n{line}\n")
    db_dir = str(tmp_path / "db")
    lineage_df = load_in_given_order(
        spark, str(tmp_path), db_dir, ["players/a.csv", "players/b.csv"]
    )
    assert collect_sorted_rows(lineage_df, "table_name", "file_no") == [
        ("games", 4),
        ("players", 1),
    ]
    assert collect_sorted_rows(read_table(spark, db_dir, "games"), "result") == [
        ("0-1",)
    ]
    assert collect_sorted_rows(read_table(spark, db_dir, "players"), "name") == [
        ("Ada",)
    ]


def test_rating_lists_are_forward_filled_and_partitioned(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo")),
        rankings=make_rows(
            "player_id year month rating",
            (1, 2024, 12, 2000),
            (1, 2024, 12, 1990),
            (2, 2025, 1, 2010),
            (1, 2025, 3, 2030),
        ),
        games=make_rows(
            "game_id white_id black_id termination game_date",
            (1, 1, 1, "Classique", date(2025, 1, 5)),
            (2, 1, 2, "Blitz", date(2025, 1, 6)),
        ),
    )
    assert collect_sorted_rows(
        publish_rating_lists(spark, data_dir, data_dir).drop("time_control")
    ) == [
        (2024, 12, 1, 2000, False, 1, None, 0),
        (2025, 1, 1, 2000, True, 2, 0, 1),
        (2025, 1, 2, 2010, False, 1, None, 0),
        (2025, 3, 1, 2030, False, 1, 30, 0),
        (2025, 3, 2, 2010, True, 2, 0, 0),
    ]
    assert (
        len([*tmp_path.glob("tables/rating_lists/*/time_control=*/year=*/month=*")])
        == 3
    )


def test_country_is_still_reported_after_last_member_leaves(spark, tmp_path):
    march, april, may = (date(2025, month, 1) for month in (3, 4, 5))
    import_rows = make_rows(
        "arrival_no player_id list_date pays elo_standard",
        (1, 1, march, "FRA", 2000),
        (2, 1, april, "ESP", 2100),
        (3, 2, may, "ESP", None),
    )
    assert collect_sorted_rows(
        federation_membership(spark, write_tables(tmp_path, players_import=import_rows))
    ) == [
        ("ESP", april, 1, 0, 1, 0, 2100.0),
        ("ESP", may, 2, 1, 0, 0, 2100.0),
        ("FRA", march, 1, 1, 0, 0, 2000.0),
        ("FRA", april, 0, 0, 0, 1, None),
        ("FRA", may, 0, 0, 0, 0, None),
    ]


def test_live_views_report_matches_diff_of_recomputed_views(spark, messy_dir, tmp_path):
    def snapshot_views(data_dir):
        session = spark.newSession()
        view_names = publish_views(Database(session, data_dir))
        return {name: Counter(session.table(name).collect()) for name in view_names}

    with scratch.cleaning_up():
        report = collect_sorted_rows(live_views(spark, messy_dir, str(tmp_path)))
    old = snapshot_views(messy_dir)
    new = snapshot_views(str(tmp_path))
    assert report == sorted(
        (
            v,
            old[v].total(),
            new[v].total(),
            (new[v] - old[v]).total(),
            (old[v] - new[v]).total(),
        )
        for v in old
    )
    for view in ("v_top_blitz", "v_tournament_standings"):
        assert Counter(spark.table(view).collect()) == new[view] != old[view]
