"""Tests that approximate statistics match the exact values within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from rookledger.operators import sketches
from rookledger.plans import reports
from tests.support import read_rows


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_quantile_rank_error_is_within_half_a_percent(spark, folders, data):
    folder = folders[data]
    ratings_by_month = defaultdict(list)
    for row in read_rows(folder, "rankings"):
        if None not in (row["year"], row["month"], row["rating"]):
            ratings_by_month[row["year"], row["month"]].append(row["rating"])
    result = sorted(reports.approx_rating_quantiles(spark, folder).collect())
    expected_keys = [
        (*month, pct)
        for month in sorted(ratings_by_month)
        for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in result] == expected_keys
    for year, month, pct, rating_count, rating in result:
        ratings = np.array(ratings_by_month[year, month])
        assert rating_count == len(ratings) and rating in ratings
        assert (
            (ratings < rating).mean() - 0.005
            <= pct / 100
            <= (ratings <= rating).mean() + 0.005
        )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_active_player_count_is_within_five_percent(spark, folders, data):
    folder = folders[data]
    players_by_period = defaultdict(list)
    for game in read_rows(folder, "games"):
        if game_date := game["game_date"]:
            for period in (
                (game_date.year, game_date.month),
                (game_date.year, 0),
                (0, 0),
            ):
                players_by_period[period] += [game["white_id"], game["black_id"]]
    result = reports.approx_active_players(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(players_by_period)
    for year, month, game_count, active_count in result:
        player_ids = players_by_period[year, month]
        assert game_count == len(player_ids) / 2
        assert active_count == pytest.approx(
            len({*player_ids} - {None}), rel=0.05, abs=2
        )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_distinct_opponent_count_is_within_ten_percent(spark, folders, data):
    folder = folders[data]
    opponents_by_player = defaultdict(list)
    for game in read_rows(folder, "games"):
        white_id = game["white_id"]
        black_id = game["black_id"]
        if len({white_id, black_id} - {None}) == 2:
            opponents_by_player[white_id].append(black_id)
            opponents_by_player[black_id].append(white_id)
    result = reports.approx_distinct_opponents(spark, folder).collect()
    assert sorted(row.player_id for row in result) == sorted(opponents_by_player)
    for player_id, game_count, opponent_count in result:
        assert 1 <= opponent_count <= game_count == len(opponents_by_player[player_id])
        assert opponent_count == pytest.approx(
            len({*opponents_by_player[player_id]}), rel=0.1, abs=2
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    games = spark.range(1, 300_001).selectExpr(
        "bigint(0) AS white_id", "id AS black_id", "date'2025-03-01' AS game_date"
    )
    for row in sketches.active_players(games).collect():
        assert row.active_players == pytest.approx(300_001, rel=0.05)
    most_active_player = (
        sketches.distinct_opponents(games).filter(col("player_id") == 0).head()
    )
    assert most_active_player.opponents == pytest.approx(300_000, rel=0.1)
