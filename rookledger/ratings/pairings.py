"""Aggregate games by pairing and compare actual scores with expected scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rookledger.functions.elo import expected_score
from rookledger.functions.results import is_ratable, white_score
from rookledger.operators.keyed import skew_join


def aggregate_pairings(games: DataFrame, *group_cols: Column) -> DataFrame:
    """Return the ratable game count ``nb`` and White's total ``score`` per (White, Black) pair.

    Pre-aggregating reduces each pairing to one row in later passes, however many games it has.
    """
    return (
        games.filter(is_ratable())
        .groupBy("white_id", "black_id", *group_cols)
        .agg(count("*").alias("nb"), F.sum(white_score()).alias("score"))
    )


def compare_to_expected_scores(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per side of each pairing, comparing its score with what ``ratings`` predict.

    ``surplus`` is the actual minus the expected score; ``variance`` is the model's score variance.
    """
    for colour in ("white", "black"):
        side_ratings = ratings.selectExpr(
            f"player_id AS {colour}_id", f"rating AS {colour}_rating"
        )
        pairs = skew_join(pairs, side_ratings, [f"{colour}_id"])
    expected = expected_score(col("white_rating"), col("black_rating"))
    return pairs.withColumn("p", expected).selectExpr(
        "stack(2, white_id, score - nb * p, black_id, nb * p - score) AS (player_id, surplus)",
        "nb",
        "nb * p * (1 - p) AS variance",
    )
