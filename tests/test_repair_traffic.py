"""Tests that repairs shuffle only potentially invalid rows."""

from pyspark.sql.functions import col

from rookledger.operators import repair
from rookledger.operators.sieve import build_bloom_filter, split_by_bloom_filters
from tests.support import measure_io_bytes, settings, collect_sorted_rows


def test_bloom_filter_split_has_no_false_negatives_or_dropped_rows(spark):
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id % 5000, 0) AS a", "id % 2 AS b"
    )
    keys_df = df.filter("id < 100").select("a", "b")
    candidates_df, unmatched_df = split_by_bloom_filters(
        df, (["a", "b"], build_bloom_filter(keys_df)), also=col("a") == 4_999
    )
    candidate_ids, unmatched_ids = (
        {row_id for (row_id,) in collect_sorted_rows(split_df, "id")}
        for split_df in (candidates_df, unmatched_df)
    )
    assert candidate_ids >= {n for n in range(20_000) if not 100 <= n % 5_000 < 4_999}
    assert (
        len(candidate_ids) < 420 and unmatched_ids == set(range(20_000)) - candidate_ids
    )


def test_validation_does_not_shuffle_valid_games(spark):
    games_df = spark.range(100_000, numPartitions=2).selectExpr(
        "id AS game_id",
        "id % 10 AS tournament_id",
        "if(id = 7, 999, pmod(xxhash64(id), 50)) AS white_id",
        "if(id = 8, 100, 50 + pmod(xxhash64(-id), 50)) AS black_id",
        "if(id = 9, '*', '1-0') AS result",
    )
    tournaments_df = spark.range(10).toDF("tournament_id")
    players_df = spark.range(101).toDF("player_id")
    tables = {"games": games_df, "players": players_df, "tournaments": tournaments_df}
    registrations_df = spark.range(1_000).selectExpr(
        "id % 10 AS tournament_id", "id div 10 AS player_id"
    )

    def count_by_reason():
        return collect_sorted_rows(
            repair.validate_games(tables, registrations_df).groupBy("reason").count()
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        counts, io_bytes = measure_io_bytes(spark, count_by_reason)
    assert counts == [
        (None, 99_997),
        ("bad_result", 1),
        ("unknown_parent", 1),
        ("unregistered", 1),
    ]
    assert 0 < io_bytes < 3 * 100_000
