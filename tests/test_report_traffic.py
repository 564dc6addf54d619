"""Tests that rating history reports avoid unnecessary shuffles."""

from rookledger.operators import history
from rookledger.operators.ranking import rank_by_rating
from rookledger.sources.database import read_table
from tests.support import measure_io_bytes, settings, collect_sorted_rows


def test_filtering_unknown_players_does_not_shuffle_history(spark):
    rankings_df = spark.range(48_000, numPartitions=2).selectExpr(
        "if(id = 0, NULL, xxhash64(id div 48)) AS player_id",
        "int(2020 + id % 4) AS year",
        "int(1 + id div 4 % 12) AS month",
        "pmod(hash(id), 3000) AS rating",
    )
    players_df = spark.range(3, 1_000).selectExpr("xxhash64(id) AS player_id")
    matched_df = rankings_df.join(players_df.hint("broadcast"), "player_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        expected_df, baseline_bytes = measure_io_bytes(
            spark, lambda: rank_by_rating(matched_df, within=history.MONTH_KEY)
        )
        ranked_df, io_bytes = measure_io_bytes(
            spark, lambda: history.compute_monthly_ranks(rankings_df, players_df)
        )
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(expected_df)
    assert 0 < io_bytes < 1.15 * baseline_bytes


def test_prefilter_drops_earlier_months_and_keeps_latest_rankings(spark, messy_dir):
    rankings_df = read_table(spark, messy_dir, "rankings")
    prefiltered_df = history.prefilter_latest_rankings(rankings_df)
    assert collect_sorted_rows(
        history.latest_rankings(prefiltered_df)
    ) == collect_sorted_rows(history.latest_rankings(rankings_df))
    non_null_keys_df = rankings_df.dropna(subset=history.PLAYER_MONTH_KEY).drop("rank")
    assert collect_sorted_rows(
        history.prefilter_latest_rankings(non_null_keys_df)
    ) == collect_sorted_rows(history.latest_rankings(non_null_keys_df))
