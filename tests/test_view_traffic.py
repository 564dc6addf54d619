"""Test that diffing and computing large views gives exact results with low shuffle volume."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, xxhash64

from rookledger.definitions import load_sql
from rookledger.operators import history, packed_rows, standings
from rookledger.operators.quality import count_row_changes
from rookledger.operators.ranking import rank_by_counting, rank_by_rating
from rookledger.plans.views import publish_views
from rookledger.sources.database import Database
from tests.messy_federation import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    measure_io_bytes,
    make_rows,
    settings,
    collect_sorted_rows,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize(
    ("expected_rows", "crowded"), [(0, []), (10**5, []), (10**8, [1])]
)
def test_row_diff_compares_all_columns_for_any_shuffle_strategy(
    spark, expected_rows, crowded
):
    common_rows = [(None, None, None), (1, "Ada", math.nan), (1, "Ada", 0.5)]
    old_rows = [
        *common_rows,
        (1, "Ada", 0.5),
        (2, "", 1.0),
        (3, "Bo", 0.0),
        (4, "Cy", None),
    ]
    new_rows = [
        *common_rows,
        common_rows[0],
        (2, None, 1.0),
        (3, "Bo", -0.0),
        (4, "Cy ", None),
        (4, "Cy", 0.0),
    ]
    snapshots = (
        spark.createDataFrame(rows, "id bigint, name string, pts double")
        for rows in (old_rows, new_rows)
    )
    changes = count_row_changes(
        *(df.coalesce(2) for df in snapshots), expected_rows, crowded=crowded
    )
    assert collect_sorted_rows(changes) == [(7, 8, 4, 3)]


def test_oversized_bucket_falls_back_to_per_row_counts(spark):
    snapshots = spark.range(900, numPartitions=3).selectExpr(
        "1L AS k", "id % 7 AS v", "id > 99 _new"
    )
    counts = packed_rows.diff_by_bucket(snapshots, "k", 900, rows_per_bucket=200)
    before = Counter(n % 7 for n in range(100))
    after = Counter(n % 7 for n in range(100, 900))
    expected = [(None, value, before[value], after[value]) for value in range(7)]
    assert (
        collect_sorted_rows(counts.groupBy("_fate", "v").sum("_before", "_after"))
        == expected
    )


def test_diffing_player_month_pairs_uses_few_io_bytes_per_row(spark):
    pairs = spark.range(100_000, numPartitions=2).selectExpr(
        "xxhash64(id div 250) AS player_id",
        "md5(string(player_id)) AS name",
        "id % 250 AS gain",
    )
    changes = count_row_changes(
        pairs.filter("gain > 0"), pairs.filter("gain < 248"), 200_000
    )
    counts, io_bytes = measure_io_bytes(spark, lambda: collect_sorted_rows(changes))
    assert counts == [(99_600, 99_200, 400, 800)]
    assert 0 < io_bytes < 3 * 200_000


def test_rank_by_counting_shuffles_rows_once_for_sparse_ids(spark):
    ratings = spark.range(50_000, numPartitions=2).selectExpr(
        "xxhash64(id) AS player_id", "int(id % 50) AS rating", "1 + id % 3 AS month"
    )
    with settings(spark, NO_BROADCAST_CONF):
        _, single_shuffle_bytes = measure_io_bytes(
            spark, ratings.repartition("rating").toArrow
        )
        _, io_bytes = measure_io_bytes(
            spark, rank_by_counting(ratings, ["month"]).toArrow
        )
    assert 0 < io_bytes < 2 * single_shuffle_bytes


def test_rank_by_counting_handles_mixed_tie_group_sizes(spark):
    ratings = spark.range(5_000).selectExpr(
        "pmod(hash(id), 2000) * 1000L - 500000 AS player_id",
        "nullif(pmod(hash(-id), if(id % 3 = 0, 200, 3)), 0) AS rating",
        "id % 2 AS month",
    )
    ranked = rank_by_counting(ratings, ["month"], ordinary_tie=100)
    assert collect_sorted_rows(ranked) == collect_sorted_rows(
        rank_by_rating(ratings, within=["month"])
    )


def test_games_of_non_skewed_tournaments_are_shuffled_once(spark):
    games = spark.range(50_000, numPartitions=2).selectExpr(
        "id div 2500 AS tournament_id",
        "xxhash64(id div 50) AS white_id",
        "xxhash64(id div 2500 * 50 + id % 50) AS black_id",
        "if(hash(id) > 0, '1-0', '0-1') AS result",
    )
    players = spark.range(1_000).select(
        xxhash64("id").alias("player_id"), expr("'' AS name")
    )
    with settings(spark, NO_BROADCAST_CONF):
        _, single_shuffle_bytes = measure_io_bytes(
            spark, games.repartition("tournament_id").toArrow
        )
        result = standings.tournament_standings(games, players, lazy=True)
        _, io_bytes = measure_io_bytes(spark, result.toArrow)
    assert 0 < io_bytes < 2 * single_shuffle_bytes


def test_views_match_sql_with_skewed_tournament_and_player(spark, tmp_path):
    tables = generate_messy_tables(seed=1)
    games = tables["games"]
    skewed_player_id = tables["players"][0]["player_id"]
    tables["games"] = games + [
        games[n % len(games)] | {"game_id": 10**6 + n, "tournament_id": 1}
        for n in range(standings.TOURNAMENT_SKEW_THRESHOLD + 1)
    ]
    months = [(2025, 2), (2025, 2), (2025, 3)] + history.PLAYER_SKEW_THRESHOLD * [
        (2025, 1)
    ]
    rows = [(skewed_player_id, 2_900 - n, *month) for n, month in enumerate(months)]
    tables["rankings"] += make_rows("player_id rating year month", *rows)
    db_dir = write_tables(tmp_path, **tables)
    for name in ("tournament_standings", "rank_diff", "rating_diff"):
        publish_views(Database(spark, db_dir), only=[f"v_{name}"])
        assert_matches_sql(spark.table(f"v_{name}"), load_sql(name), db_dir)
