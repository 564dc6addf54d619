"""As-of joins between games and the published ratings in effect when they were played."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    last,
    lit,
    when,
    year,
)

from rookledger.functions.elo import expected_score, monthly_rating_change
from rookledger.functions.periods import month_sort_key, year_and_month
from rookledger.functions.results import is_ratable, white_score
from rookledger.operators.games import by_colour, score_sides
from rookledger.operators.history import PLAYER_MONTH_KEY
from rookledger.operators.keyed import skew_join


def with_list_rating(
    df: DataFrame, rankings: DataFrame, player_col: str, date_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the player's latest list rating as of the month of ``date_col``.

    The rating is resolved once per player and month, then joined on both. Each row thus has at most
    one match however long the history is, and hot player ids can be split. ``df`` is read twice.
    """
    return _with_ratings(df, rankings, date_col, {player_col: output_col})


def with_list_ratings(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add ``white_rating`` and ``black_rating`` as of each game's date."""
    names = {"white_id": "white_rating", "black_id": "black_rating"}
    return _with_ratings(games, rankings, "game_date", names)


def ratings_at_game_time(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each game with both list ratings and whether the lower-rated side won."""
    white_rating = col("white_rating")
    black_rating = col("black_rating")
    score = white_score()
    is_upset = (
        when(white_rating < black_rating, score.eqNullSafe(1))
        .when(white_rating > black_rating, score.eqNullSafe(0))
        .when(white_rating == black_rating, False)
    )
    return with_list_ratings(games, rankings).select(
        "game_id",
        "white_id",
        "black_id",
        white_rating,
        black_rating,
        is_upset.alias("upset"),
    )


def elo_changes(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute each player's monthly Elo change from the list ratings in effect that month."""
    with_ratings = with_list_ratings(games.filter(is_ratable()), rankings)
    rated_games = with_ratings.filter(
        "white_rating IS NOT NULL AND black_rating IS NOT NULL"
    )
    player_rating = by_colour("white_rating", "black_rating")
    opponent_rating = by_colour("black_rating", "white_rating")
    monthly_totals = (
        score_sides(rated_games.withColumns(year_and_month("game_date")))
        .groupBy(*PLAYER_MONTH_KEY, player_rating.alias("old_rating"))
        .agg(
            count("*").alias("nb"),
            F.sum("score").alias("score"),
            F.sum(expected_score(player_rating, opponent_rating)).alias("expected"),
        )
    )
    rating_change = monthly_rating_change(col("nb"), col("score") - col("expected"))
    return monthly_totals.select(
        *PLAYER_MONTH_KEY,
        "nb",
        "score",
        "expected",
        "old_rating",
        (col("old_rating") + rating_change).alias("new_rating"),
    )


def _with_ratings(
    df: DataFrame, rankings: DataFrame, date_col: str, names: dict[str, str]
) -> DataFrame:
    """Add as-of ratings. ``names`` maps each player id column to its output column."""
    enriched = df.withColumn(
        "_month", month_sort_key(year(date_col), F.month(date_col))
    )
    lookup_keys = enriched.select(explode(array(*names)).alias("player_id"), "_month")
    as_of_ratings = _get_ratings_as_of(lookup_keys, rankings)
    for player_col, output_col in names.items():
        ratings = as_of_ratings.toDF(player_col, "_month", output_col)
        enriched = skew_join(enriched, ratings, [player_col, "_month"], "left")
    return enriched.select(*df.columns, *names.values())


def _get_ratings_as_of(lookup_keys: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the as-of ``rating`` for each distinct ``player_id, _month`` lookup key that has one.

    The lookup keys are unioned with the published ratings, which are forward-filled in one pass.
    Rows are deduplicated first, so each window partition is bounded by the number of months.
    """
    month = month_sort_key(col("year"), col("month")).alias("_month")
    published = rankings.select("player_id", month, "rating", lit(False).alias("asked"))
    combined = published.unionByName(
        lookup_keys.withColumn("asked", lit(True)), allowMissingColumns=True
    )
    key = ["player_id", "_month"]
    monthly = (
        combined.dropna(subset=key)
        .groupBy(*key)
        .agg(F.max("rating").alias("rating"), bool_or("asked").alias("asked"))
    )
    player_window = Window.partitionBy("player_id").orderBy("_month")
    forward_filled = monthly.withColumn(
        "rating", last("rating", ignorenulls=True).over(player_window)
    )
    return forward_filled.filter("asked AND rating IS NOT NULL").select(*key, "rating")
