"""Tests for skew handling, shuffle counts and pushdown on large or skewed data."""

import re
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, rank, spark_partition_id

from rookledger.catalog import discover_jobs
from rookledger.definitions import load_sql
from rookledger.operators import (
    history,
    imports,
    keyed,
    list_ratings,
    quality,
    rules,
    standings,
)
from rookledger.operators.careers import title_history
from rookledger.operators.games import recent_form
from rookledger.operators.loading import games_from
from rookledger.operators.players import country_leaders
from rookledger.operators.ranking import (
    leaderboard_order,
    rank_by_counting,
    rank_by_rating,
    top_per_group,
)
from rookledger.plans.views import publish_views
from rookledger.sources.database import Database, read_table, read_tables
from rookledger.sources.deliveries import read_csv_files
from rookledger.sources.scratch import materialize
from tests.messy_federation import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    make_rows,
    settings,
    collect_sorted_rows,
    write_tables,
)

# Simulate large data: disable auto-broadcast and lower the partition size thresholds to a few KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def lopsided(spark):
    """Yield skewed rows usable as games or rating history; a third have player 0 and tournament 0."""
    hot_key_template = "if(id % 3 = 0, 0, {})"
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 60_000, numPartitions=8).selectExpr(
            "id AS game_id",
            hot_key_template.format("id % 500") + " AS tournament_id",
            hot_key_template.format("id % 20000") + " AS white_id",
            "id div 3 AS black_id",
            "'1-0' AS result",
            "date'2025-01-01' AS game_date",
            "string(white_id) AS pgn",
            "white_id AS player_id",
            "2025 AS year",
            "int(" + hot_key_template.format("1 + id div 20000") + ") AS month",
            "pmod(hash(id), 3000) AS rating",
        )


def has_skew_join(df):
    df.toArrow()
    return "skew=true" in get_physical_plan(df)


def count_shuffles(df):
    df.toArrow()
    return len(
        re.findall(
            r"- Exchange \(", get_physical_plan(df).partition("== Initial Plan")[0]
        )
    )


def test_only_skew_join_splits_hot_key_when_joining_an_aggregate(lopsided):
    counts = lopsided.groupBy("player_id").count()
    assert not has_skew_join(lopsided.join(counts, "player_id"))
    assert has_skew_join(keyed.skew_join(lopsided, counts, ["player_id"]))


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            partial(standings.tournament_standings, lazy=True), id="standings"
        ),
        history.top_latest_ratings,
        history.rating_diff,
        quality.stale_current_ratings,
        pytest.param(lambda df, _: rules.with_verdict(df, df), id="with_verdict"),
        pytest.param(
            lambda df, _: list_ratings.with_list_ratings(df, df), id="list_ratings"
        ),
    ],
)
def test_hot_player_key_triggers_skew_join(spark, lopsided, operator):
    players = spark.range(20_000).selectExpr(
        "id AS player_id", "'' AS name", "1500 AS rating"
    )
    # The hot key is in a third of the games but only a sixth of the per-side rows, so this many
    # partitions are needed to exceed Spark's skew threshold of five times the median size.
    with settings(spark, {"spark.sql.shuffle.partitions": 96}):
        assert has_skew_join(operator(lopsided, players))


def test_duplicate_pgn_rows_are_distributed_across_partitions(lopsided):
    partition_ids = quality.duplicate_pgn(lopsided).select(
        spark_partition_id().alias("task")
    )
    assert partition_ids.toPandas().task.value_counts().max() < 6_000


def test_skew_join_matches_keys_of_different_types(spark):
    int_keys = spark.sql("SELECT explode(array(1, NULL)) AS id")
    assert collect_sorted_rows(keyed.skew_join(int_keys, spark.range(3), ["id"])) == [
        (1,)
    ]
    assert collect_sorted_rows(
        keyed.skew_join(int_keys, int_keys, ["id"], "left_anti")
    ) == [(None,)]


@pytest.mark.parametrize("within", [[], ["month"]])
def test_rank_by_rating_matches_row_number_and_distributes_duplicates(lopsided, within):
    df = lopsided.selectExpr(
        "player_id",
        "nullif(month, 0) AS month",
        "if(player_id = 0, NULL, rating % 50) AS rating",
    ).select("player_id", "rating", *within)
    ranked = rank_by_rating(df, within=within)
    expected_rank = F.row_number().over(
        Window.partitionBy(*within).orderBy(*leaderboard_order())
    )
    assert collect_sorted_rows(ranked) == collect_sorted_rows(
        df.withColumn("rank", expected_rank)
    )
    sorted_df = df.sparkSession.read.parquet(*ranked.inputFiles())
    assert (
        max(row["count"] for row in sorted_df.groupBy("_run").count().collect()) < 6_000
    )


def test_rank_by_rating_does_not_reshuffle_sorted_rows(spark, lopsided):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert count_shuffles(rank_by_rating(lopsided, within=["month"])) == 0


def test_read_csv_files_does_not_shuffle_by_file_path(spark, tmp_path):
    csv_path = tmp_path / "games.csv"
    csv_path.write_text("".join(f"{n},{n**3}\n" for n in range(1, 60_001)))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        lines = read_csv_files(spark, [(str(csv_path), "games")])
        assert count_shuffles(lines) == 0
    assert collect_sorted_rows(lines.where("line_no = 60000")) == [
        (1, 60_000, "games", f"60000,{60_000**3}")
    ]


def test_standings_rank_matches_window_rank_across_score_magnitudes(spark):
    scores = spark.range(5_000).selectExpr(
        "id % 3 AS tournament_id",
        "id AS player_id",
        "pmod(hash(id), 4) / 2 AS pts",
        "pmod(hash(-id), 9) * 511.75D + pmod(hash(id, 1), 4) / 4 AS sb_score",
    )
    rank_window = Window.partitionBy("tournament_id").orderBy(
        desc("pts"), desc("sb_score")
    )
    expected = scores.withColumn("classement", rank().over(rank_window))
    assert collect_sorted_rows(
        standings.with_standings_rank(scores)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(("count", "pushed"), [(3, "In"), (5_000, "LessThanOrEqual")])
def test_id_filter_pushes_down_in_list_for_few_ids_and_range_for_many(
    spark, messy_dir, count, pushed
):
    games = read_table(spark, messy_dir, "games")
    filtered = games.transform(
        keyed.build_id_filter(spark.range(count).toDF("game_id"))
    )
    assert f"{pushed}(game_id" in get_physical_plan(filtered)
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        games.where(f"game_id BETWEEN 0 AND {count - 1}")
    )


@pytest.mark.parametrize(
    ("operator", "tables"),
    [
        (recent_form, "games"),
        (country_leaders, "players"),
        (standings.top_tournament_performers, "games players"),
        (history.top_latest_ratings, "rankings players"),
        (imports.new_players, "players players_import"),
        (imports.new_history, "rankings rankings_import players"),
        (imports.upsert_players, "players players_import"),
        (title_history, "players_import"),
        (games_from, "csv_lines"),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, operator, tables
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(
            operator(*read_tables(spark, sample_dir, *tables.split()))
        )
    assert re.search(r"row_number\(\), \d+, Partial", plan)


def test_top_per_group_splits_groups_above_window_group_limit_threshold(lopsided):
    order = [desc("rating"), asc("game_id")]
    top = top_per_group(lopsided, ["tournament_id"], order, 2_000)
    row_number = F.row_number().over(
        Window.partitionBy("tournament_id").orderBy(*order)
    )
    expected = lopsided.withColumn("place", row_number).where("place <= 2000")
    assert collect_sorted_rows(top, "game_id") == collect_sorted_rows(
        expected, "game_id"
    )
    assert re.search(
        r"hashpartitioning\(tournament_id#\w+, _task", get_physical_plan(top)
    )


@pytest.mark.parametrize(
    "name",
    [
        "tournament_report",
        "elo_changes",
        "check_foreign_keys",
        "player_score",
        "head_to_head",
    ],
)
def test_unused_pgn_column_is_pruned(spark, sample_dir, name):
    assert "pgn" not in get_physical_plan(discover_jobs()[name](spark, sample_dir))


def test_tournament_filter_is_pushed_down_to_every_games_scan(spark, sample_dir):
    publish_views(
        Database(spark, sample_dir), only=["v_tournament_standings"], replace=True
    )
    plan = get_physical_plan(
        spark.sql("SELECT * FROM v_tournament_standings WHERE tournament_id = 1")
    )
    filters = re.findall(r"games\.parquet\]\nPushedFilters: (.*)", plan)
    assert len(filters) == plan.count("games.parquet") > 0
    assert all("EqualTo(tournament_id,1)" in pushed for pushed in filters)


def test_standings_and_rating_diff_stay_within_shuffle_budget(spark, messy_dir):
    games, rankings, players = read_tables(
        spark, messy_dir, "games", "rankings", "players"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scores = standings.compute_tournament_scores(
            standings.compute_pair_totals(games), players
        )
        assert count_shuffles(scores) <= 7
        assert count_shuffles(standings.tournament_standings(games, players)) <= 7
        assert count_shuffles(history.rating_diff(rankings, players)) <= 7
        assert "Join" not in get_physical_plan(
            discover_jobs()["big_movers"](spark, messy_dir)
        )


def test_rating_diff_scans_and_shuffles_unskewed_history_once(spark, messy_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pairs = discover_jobs()["rating_diff"](spark, messy_dir)
        assert get_physical_plan(pairs).count("rankings.parquet") == 1
        assert count_shuffles(pairs) == 2, "one of the history, and one of the names"


@pytest.mark.parametrize("name", ["rating_diff", "big_movers"])
def test_month_pairs_match_sql_for_skewed_and_unskewed_players(spark, tmp_path, name):
    tables = generate_messy_tables(seed=1)
    months = [(2024, None), (None, 1), (2025, 2), (2025, 2), (2026, None)]
    months += history.PLAYER_SKEW_THRESHOLD * [(2025, 1)]
    for player_id in (tables["players"][0]["player_id"], 10**9):
        rows = [(player_id, 2_900 - n, *month) for n, month in enumerate(months)]
        tables["rankings"] += make_rows("player_id rating year month", *rows)
    folder = write_tables(tmp_path, **tables)
    assert_matches_sql(discover_jobs()[name](spark, folder), load_sql(name), folder)


@pytest.mark.parametrize("max_gap", [0, 1, 14])
def test_rating_diff_with_max_gap_uses_month_as_join_key(spark, sample_dir, max_gap):
    result = discover_jobs()["rating_diff"](spark, sample_dir, max_gap)
    month_gap_sql = (
        f"FROM ({load_sql('rating_diff')}) WHERE (year2 - year1) * 12 + month2 - month1"
    )
    assert_matches_sql(result, f"{month_gap_sql} <= {max_gap}", sample_dir)
    assert not max_gap or re.search(r"Left keys.*month_no2", get_physical_plan(result))


def test_ratings_at_game_time_uses_equi_join_on_month(spark, messy_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        rated_games = discover_jobs()["ratings_at_game_time"](spark, messy_dir)
        assert (
            count_shuffles(rated_games) == 5
        ), "three for the ratings of both colours, two of the games"
    join_keys = re.findall(r"Left keys.*", get_physical_plan(rated_games))
    assert join_keys and all("_month" in key for key in join_keys)
    assert set(re.findall(r"Join condition: (.*)", get_physical_plan(rated_games))) == {
        "None"
    }


def test_rank_by_counting_matches_sort_based_ranking(spark):
    df = spark.range(5_000).selectExpr(
        "pmod(hash(id), 2000) * 1000L - 500000 AS player_id",
        "nullif(pmod(hash(-id), 5), 0) AS rating",
        "id % 2 AS month",
    )
    expected = rank_by_rating(df, within=["month"])
    assert collect_sorted_rows(rank_by_counting(df, ["month"])) == collect_sorted_rows(
        expected
    )


def test_pgn_is_shuffled_once_and_never_used_as_shuffle_key(spark, sample_dir):
    tables = "game_submissions", "submission_log", "registrations", "games"
    submissions, *other_tables = read_tables(spark, sample_dir, *tables)
    validated = materialize(rules.validate_submissions(submissions, *other_tables))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        games = rules.get_recorded_games(validated, submissions)
        assert count_shuffles(games) == 2
    assert not re.search(r"(Keys \[|hashpartitioning).*pgn", get_physical_plan(games))
