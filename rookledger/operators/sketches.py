"""Approximate statistics from fixed-size sketches, built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
)

from rookledger.functions.periods import year_and_month
from rookledger.operators.games import unpivot_sides
from rookledger.operators.history import HAS_MONTH, MONTH_KEY

PERCENTS = (10, 25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# An HLL sketch with 2^bits registers has a standard error of 1.04 / 2^(bits/2): 0.6% and 1.6% here.
_PLAYER_SKETCH_BITS = 15
_OPPONENT_SKETCH_BITS = 12


def rating_quantiles(
    rankings: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return each month's approximate rating percentiles and exact count of rated rows."""
    fractions = [percentile / 100 for percentile in percentiles]
    monthly = (
        rankings.filter(f"{HAS_MONTH} AND rating IS NOT NULL")
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("nb"),
            percentile_approx("rating", fractions, _QUANTILE_ACCURACY).alias("ratings"),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "ratings"))
    exploded = monthly.select(*MONTH_KEY, "nb", quantiles.alias("pct", "rating"))
    return exploded.select(*MONTH_KEY, "pct", "nb", "rating")


def active_players(games: DataFrame) -> DataFrame:
    """Count games and estimate distinct players per month, per year (month 0) and overall (year 0).

    Games are scanned once. Yearly and overall estimates are unions of the monthly sketches.
    """
    dated_games = games.filter("game_date IS NOT NULL").withColumns(
        year_and_month("game_date")
    )
    monthly = dated_games.groupBy(*MONTH_KEY).agg(
        count("*").alias("nb_games"),
        hll_union(
            hll_sketch_agg("white_id", _PLAYER_SKETCH_BITS),
            hll_sketch_agg("black_id", _PLAYER_SKETCH_BITS),
        ).alias("players"),
    )
    aggregates = [
        F.sum("nb_games").alias("nb_games"),
        hll_sketch_estimate(hll_union_agg("players")).alias("active_players"),
    ]
    rollups = monthly.groupingSets([MONTH_KEY, ["year"]], *MONTH_KEY).agg(*aggregates)
    return rollups.unionByName(
        monthly.agg(*aggregates), allowMissingColumns=True
    ).fillna(0)


def distinct_opponents(games: DataFrame) -> DataFrame:
    """Count games exactly and estimate distinct opponents per player id, excluding self-play."""
    approx_opponents = hll_sketch_estimate(
        hll_sketch_agg("opponent_id", _OPPONENT_SKETCH_BITS)
    )
    return (
        unpivot_sides(games.filter("white_id != black_id"))
        .groupBy("player_id")
        .agg(
            count("*").alias("nb_games"),
            least(approx_opponents, count("*")).alias("opponents"),
        )
    )
