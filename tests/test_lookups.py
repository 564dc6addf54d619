"""Tests that tournament, player and pair lookups are correct, pruned and read the latest commit."""

import re
import time
from pathlib import Path

import duckdb
import pytest

from rookledger import cli
from rookledger.catalog import discover_jobs
from rookledger.definitions import load_sql
from rookledger.operators import standings
from rookledger.plans import games
from rookledger.plans.loading import rebuild_tables
from rookledger.plans.lookups import DatabaseReader, answer_lookups, cluster_games
from rookledger.plans.maintenance import record_games
from rookledger.plans.views import publish_views
from rookledger.sources import layout, scratch
from rookledger.sources.database import Database, read_table
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    get_physical_plan,
    make_rows,
    settings,
    collect_sorted_rows,
    write_tables,
)

RECENT_FORM_SQL = (
    f"SELECT name, last5_results FROM ({load_sql('recent_form')}) NATURAL JOIN players"
)
GAME_COLUMNS = "game_id tournament_id white_id black_id result"


def get_games_pushed_filters(df):
    plan = get_physical_plan(df)
    filters = re.findall(r"games\.parquet\]\nPushedFilters: (.*)", plan)
    assert len(filters) == plan.count("games.parquet") > 0
    return filters


def get_max_games_scan_rows(df):
    """Return the largest output row count of any games scan. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        x for x in map(leaves.apply, range(leaves.size())) if "white_id" in x.toString()
    ]
    return max(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_row_group_stats(df, column):
    """Return (min, max, has Bloom filter) for ``column`` in each Parquet row group."""
    files = [file.removeprefix("file://") for file in df.inputFiles()]
    with duckdb.connect() as connection:
        return connection.execute(
            "SELECT stats_min::BIGINT, stats_max::BIGINT, bloom_filter_offset IS NOT NULL"
            " FROM parquet_metadata(?) WHERE path_in_schema = ?",
            [files, column],
        ).fetchall()


@pytest.mark.parametrize("player_id", [0, 3, 10**12])
def test_player_lookup_matches_filtered_full_query(spark, messy_dir, player_id):
    score_df = games.player_score(spark, messy_dir, player_id)
    form_df = games.recent_form(spark, messy_dir, player_id)
    expected_filter = (
        f"[Or(EqualTo(white_id,{player_id}),EqualTo(black_id,{player_id}))]"
    )
    assert (
        get_games_pushed_filters(score_df)
        == get_games_pushed_filters(form_df)
        == [expected_filter]
    )
    where_clause = f"WHERE player_id = {player_id}"
    assert_matches_sql(
        score_df, f"FROM ({load_sql('player_score')}) {where_clause}", messy_dir
    )
    assert_matches_sql(form_df, f"{RECENT_FORM_SQL} {where_clause}", messy_dir)


@pytest.mark.parametrize(
    ("pair", "rows"),
    [
        ((1, 2), [(1, 2, 2, 1, 0)]),
        ((2, 1), [(1, 2, 2, 1, 0)]),
        ((2, 2), [(2, 2, 0, 0, 0)]),
        ((2, 3), []),
    ],
)
def test_pair_lookup_ignores_player_order(spark, tmp_path, pair, rows):
    results = [
        (1, 2, "1-0"),
        (2, 1, "0-1"),
        (2, 1, "0.5-0.5"),
        (2, 2, "1-0"),
        (1, 3, "1-0"),
    ]
    game_rows = make_rows(
        GAME_COLUMNS, *[(n, 1, *game) for n, game in enumerate(results)]
    )
    data_dir = write_tables(tmp_path, games=game_rows)
    (pushed,) = get_games_pushed_filters(games.head_to_head(spark, data_dir, pair))
    assert all(
        f"EqualTo({side}_id,{n})" in pushed for side in ("white", "black") for n in pair
    )
    assert collect_sorted_rows(games.head_to_head(spark, data_dir, pair)) == rows


@pytest.mark.parametrize(
    "name",
    [
        "tournament_standings",
        "tournament_points",
        "tournament_performance",
        "top_tournament_performers",
        "sonneborn_berger",
    ],
)
@pytest.mark.parametrize("tournament_id", [1, 10**12])
def test_tournament_lookup_matches_filtered_full_query(
    spark, messy_dir, name, tournament_id
):
    expected_sql = f"FROM ({load_sql(name)}) WHERE tournament_id = {tournament_id}"
    with scratch.cleaning_up() as scope:
        result_df = discover_jobs()[name](spark, messy_dir, tournament_id=tournament_id)
        assert_matches_sql(result_df, expected_sql, messy_dir)
        for table in scope.tables:
            assert table.rows.filter(f"tournament_id != {tournament_id}").isEmpty()


@pytest.mark.parametrize(
    ("view", "lookup"),
    [
        ("v_player_score", "player_id = 3"),
        ("v_recent_form", "player_id = 3"),
        ("v_h2h_summary", "p1 = 3 AND p2 = 5"),
    ],
)
def test_view_filter_is_pushed_down_to_white_and_black_scans(
    spark, messy_dir, view, lookup
):
    publish_views(Database(spark, messy_dir), only=[view])
    white_filters, black_filters = get_games_pushed_filters(
        spark.sql(f"SELECT * FROM {view} WHERE {lookup}")
    )
    assert (
        "EqualTo(white_id,3)" in white_filters
        and "EqualTo(black_id,3)" in black_filters
    )


def test_rebuild_clusters_games_by_tournament(spark, tmp_path):
    # Skewed input: one league has a third of the games, interleaved with 200 other tournaments.
    tournament_expr = "if(id % 3 = 0, 0, 1 + id % 200)"
    line_expr = f"concat_ws(',', id, {tournament_expr}, '', id % 50, id % 49, '1-0')"
    lines_df = spark.range(2, 30_002).selectExpr(
        "1L AS file_no", "id AS line_no", "'games' AS layout", f"{line_expr} AS line"
    )
    lines_df.write.parquet(str(tmp_path / "csv_lines.parquet"))
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.exchange.reuse": False}
    ):
        rebuild_tables(spark, str(tmp_path), str(tmp_path))
        games_df = read_table(spark, str(tmp_path), "games")
        players_df = spark.range(50).selectExpr("id AS player_id", "'' AS name")
        rows_scanned = get_max_games_scan_rows(
            standings.tournament_standings(games_df, players_df, 77, lazy=True)
        )
    row_groups = get_row_group_stats(games_df, "tournament_id")
    assert (
        len(row_groups) == 8
        and sum(low <= 77 <= high for low, high, _ in row_groups) <= 2
    )
    assert 100 <= rows_scanned < 9_000 and sum(low == 0 for low, *_ in row_groups) >= 3


def test_player_lookups_prune_row_groups_with_bloom_filters(spark, tmp_path):
    # Player IDs are unsorted, so only Bloom filters can prune row groups.
    games_df = spark.range(total_rows := 5 * layout.ROWS_PER_ROW_GROUP).selectExpr(
        "id AS game_id",
        "id % 1000 AS tournament_id",
        "xxhash64(id) AS white_id",
        "xxhash64(-1 - id) AS black_id",
        "'1-0' AS result",
    )
    games_df.write.parquet(str(tmp_path / "games.parquet"))
    _, _, white_id, black_id, _ = games_df.head()
    data_dir = write_tables(
        tmp_path, players=make_rows("player_id name", (black_id, "Bo"))
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 1}
    ):
        row_groups = get_row_group_stats(
            cluster_games(spark, data_dir, data_dir), "black_id"
        )
        assert [
            low < black_id < high and has_bloom for low, high, has_bloom in row_groups
        ] == 5 * [True]
        for lookup_df in (
            games.player_score(spark, data_dir, black_id),
            games.recent_form(spark, data_dir, black_id),
            games.head_to_head(spark, data_dir, (black_id, white_id)),
        ):
            assert (
                0 < get_max_games_scan_rows(lookup_df) <= total_rows / 5
                and len(lookup_df.collect()) == 1
            )


def test_answer_lookups_accepts_custom_ids(spark, messy_dir):
    sql = load_sql("answer_lookups").replace(
        "tournament_id = 1\n", "tournament_id = 2\n"
    )
    sql = sql.replace("= 119", "= 3").replace("= 190", "= 5")
    result_df = answer_lookups(
        spark, messy_dir, tournament_id=2, player_id=3, pair=(5, 3)
    )
    assert_matches_sql(result_df, sql, messy_dir)


def test_views_reflect_commits_from_another_session(spark, tmp_path):
    submission = {
        "submission_id": 1,
        "batch_id": 1,
        "tournament_id": 30,
        "result": "0-1",
    }
    data_dir = write_tables(
        tmp_path,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo")),
        registrations=make_rows("tournament_id player_id", (30, 1), (30, 2)),
        game_submissions=[submission | {"white_id": 1, "black_id": 2}],
    )
    publish_views(
        Database(spark, data_dir), only=["v_recent_form", "v_rankings_latest"]
    )
    record_games(spark.newSession(), data_dir, data_dir)
    assert collect_sorted_rows(spark.sql("SELECT * FROM v_recent_form")) == [
        (1, "L"),
        (2, "W"),
    ]
    assert spark.table("v_rankings_latest").count() == 2


def commit_via_path_alias(spark, data_dir, *game):
    """Commit a game through a symlink, so it can be detected only via the file system."""
    alias_path = Path(data_dir).with_name(f"link-{game[0]}")
    alias_path.symlink_to(data_dir)
    db = Database(spark.newSession(), str(alias_path))
    db.append(
        "games", create_dataframe(db.spark, "games", make_rows(GAME_COLUMNS, game))
    )
    db.commit()


def test_reader_detects_commits_from_other_processes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "db", players=make_rows("player_id name", (1, "Ada"), (2, "Bo"))
    )
    with DatabaseReader(Database(spark, data_dir), poll_seconds=3_600) as reader:
        initial_score_df = reader.score(1)
        commit_via_path_alias(spark, data_dir, 1, 30, 1, 2, "1-0")
        assert spark.table("v_recent_form").isEmpty()
        assert collect_sorted_rows(reader.sql("SELECT * FROM v_recent_form")) == [
            (1, "W"),
            (2, "L"),
        ]
        commit_via_path_alias(spark, data_dir, 2, 30, 2, 1, "1/2-1/2")
        assert collect_sorted_rows(reader.form(1)) == [("Ada", "DW")]
        assert collect_sorted_rows(initial_score_df) == [(1, "Ada", 0, 0, 0)]


def test_reader_refreshes_views_in_background(spark, tmp_path):
    data_dir = write_tables(tmp_path / "db")
    with DatabaseReader(Database(spark, data_dir), poll_seconds=0.2):
        commit_via_path_alias(spark, data_dir, 1, 30, 1, 2, "1-0")
        deadline = time.monotonic() + 300
        while spark.table("v_h2h_summary").isEmpty() and time.monotonic() < deadline:
            time.sleep(1)
    assert collect_sorted_rows(spark.table("v_h2h_summary")) == [(1, 2, 1, 0, 0)]


@pytest.mark.parametrize(
    ("command", "wanted"),
    [
        ("tournament_standings --tournament-id 7", [(7, 1, "Ada", 1, 1, 1)]),
        ("player_score --player-id 2", [(2, "Bo", 0, 0, 1)]),
        ("recent_form --player-id 2", [("Bo", "L")]),
        ("head_to_head --pair 2 1", [(1, 2, 1, 0, 0)]),
    ],
)
def test_cli_runs_lookups(spark, tmp_path, command, wanted):
    data_dir = write_tables(
        tmp_path / "db",
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo")),
        games=make_rows(GAME_COLUMNS, (1, 6, 1, 2, "1-0"), (2, 7, 1, 1, "1-0")),
    )
    job, *options = command.split()
    cli.main([job, data_dir, *options, "--save", str(tmp_path / "answer")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == wanted
