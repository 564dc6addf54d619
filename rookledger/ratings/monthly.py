"""Compute monthly rating lists from games, starting each month from the previous ratings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from rookledger.functions.elo import STARTING_RATING, monthly_rating_change
from rookledger.operators.games import active_player_ids
from rookledger.operators.history import MONTH_KEY, get_monthly_ratings
from rookledger.operators.keyed import first_per_key
from rookledger.ratings.pairings import compare_to_expected_scores, aggregate_pairings
from rookledger.sources.scratch import ScratchTable, materialize


def replay_months(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each player's rating at the start and end of every month in which they played.

    Players start from their earliest listed rating, defaulting to 1500. Months run sequentially
    because each depends on the previous one. Each iteration reads only that month's partition and
    rates all of its games as one batch.
    """
    month_no = (F.year("game_date") * 12 + F.month("game_date") - 1).alias("month_no")
    monthly_pairs = aggregate_pairings(games.filter("game_date IS NOT NULL"), month_no)
    pairs = ScratchTable(
        monthly_pairs.hint("rebalance", "month_no"), partition_by=["month_no"]
    )
    months = sorted(
        row.month_no for row in pairs.rows.select("month_no").distinct().collect()
    )

    ratings = materialize(_get_starting_ratings(pairs.rows, rankings))
    rating_lists = []
    # If there are no games, process one empty month so the result still has the expected schema.
    for month in months or [0]:
        ratings = materialize(
            _rate_month(ratings, pairs.rows.filter(f"month_no = {month}"))
        )
        rating_lists.append(_to_rating_list(ratings, month))
    pairs.discard()
    return reduce(DataFrame.union, rating_lists)


def _get_starting_ratings(pairs: DataFrame, rankings: DataFrame) -> DataFrame:
    earliest_ratings = first_per_key(
        get_monthly_ratings(rankings), ["player_id"], MONTH_KEY
    )
    return (
        active_player_ids(pairs)
        .join(earliest_ratings, "player_id", "left")
        .select("player_id", coalesce("rating", lit(STARTING_RATING)).alias("rating"))
    )


def _rate_month(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return month-end ratings. Inactive players keep their ``rating`` and have a null ``nb``."""
    combined = compare_to_expected_scores(pairs, ratings).unionByName(
        ratings.select("player_id", "rating"), allowMissingColumns=True
    )
    num_games = F.sum("nb")
    old_rating = F.max("rating")
    new_rating = coalesce(
        old_rating + monthly_rating_change(num_games, F.sum("surplus")), old_rating
    )
    return combined.groupBy("player_id").agg(
        num_games.alias("nb"),
        old_rating.alias("old_rating"),
        new_rating.alias("rating"),
    )


def _to_rating_list(ratings: DataFrame, month_no: int) -> DataFrame:
    year, month = divmod(month_no, 12)
    return ratings.filter("nb IS NOT NULL").selectExpr(
        "player_id",
        f"{year} AS year",
        f"{month + 1} AS month",
        "nb",
        "old_rating",
        "rating AS new_rating",
    )
