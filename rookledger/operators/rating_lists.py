"""Complete monthly rating lists for each time control."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lag,
    try_subtract,
    when,
)

from rookledger.functions.periods import year_and_month
from rookledger.operators.calendars import forward_fill
from rookledger.operators.history import MONTH_KEY, PLAYER_MONTH_KEY
from rookledger.operators.keyed import join_known_players
from rookledger.operators.ranking import rank_by_rating
from rookledger.sources.scratch import materialize

# Maps each time control, as named in the games table, to its rating column in the history.
TIME_CONTROLS = {"Classique": "rating", "Rapide": "elo_rapid", "Blitz": "elo_blitz"}

_LIST_KEY = ["time_control", *MONTH_KEY]
_PLAYER_KEY = ["time_control", "player_id"]


def rating_lists(
    rankings: DataFrame, players: DataFrame, games: DataFrame
) -> DataFrame:
    """Return one row per list and known player rated in or before its month, ranked by rating.

    Each month in the history has three lists. A player's highest rating of the month is used and
    forward-filled (flagged ``carried``) until their next one. ``gain`` is null on their first list.
    """
    valid_history = rankings.filter("year IS NOT NULL AND month BETWEEN 1 AND 12")
    max_ratings = [
        F.max(column).alias(control) for control, column in TIME_CONTROLS.items()
    ]
    monthly = materialize(
        join_known_players(
            valid_history.groupBy(*PLAYER_MONTH_KEY).agg(*max_ratings), players
        )
    )
    ratings = monthly.unpivot(
        PLAYER_MONTH_KEY, list(TIME_CONTROLS), "time_control", "rating"
    )
    previous_rating = lag("rating").over(
        Window.partitionBy(*_PLAYER_KEY).orderBy(*MONTH_KEY)
    )
    observed = ratings.dropna().withColumn(
        "gain", try_subtract("rating", previous_rating)
    )
    filled = forward_fill(observed, _PLAYER_KEY, monthly.select(*MONTH_KEY)).withColumn(
        "gain", when(col("carried"), 0).otherwise(col("gain"))
    )
    with_game_counts = filled.join(
        _count_games_played(games), [*_LIST_KEY, "player_id"], "left"
    )
    return rank_by_rating(with_game_counts.fillna(0, ["nb_games"]), within=_LIST_KEY)


def _count_games_played(games: DataFrame) -> DataFrame:
    """Count games per rating list and player. A self-play game counts once."""
    rated_games = games.filter(col("termination").isin(*TIME_CONTROLS))
    sides = rated_games.withColumns(year_and_month("game_date")).select(
        col("termination").alias("time_control"),
        *MONTH_KEY,
        explode(array_distinct(array("white_id", "black_id"))).alias("player_id"),
    )
    return sides.groupBy(*sides.columns).agg(count("*").alias("nb_games"))
