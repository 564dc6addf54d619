"""Imputation of missing blitz ratings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rookledger.functions.periods import age
from rookledger.models.linear import age_features, clip, fit_linear

# One in this many players is held out of training to evaluate the model.
HOLDOUT_MODULUS = 5

_MAX_RATING_GAP = 400


def estimate_blitz_rating(players: DataFrame, as_of: date) -> DataFrame:
    """Return a blitz rating ``estimate`` and the dataset ``split`` for every rated player.

    The model predicts the gap between the blitz and standard ratings: players who are stronger at
    rapid are also stronger at blitz, and speed declines with age.
    """
    split = (
        when(col("elo_blitz").isNull(), "missing")
        .when(col("player_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    rated_players = players.filter("rating IS NOT NULL").withColumn("split", split)
    rating = col("rating").cast("double")
    rapid_gap, blitz_gap = (
        clip(col(rating_col) - rating, -_MAX_RATING_GAP, _MAX_RATING_GAP)
        for rating_col in ("elo_rapid", "elo_blitz")
    )
    is_rapid_missing = rapid_gap.isNull()
    features = [
        rapid_gap,
        is_rapid_missing,
        when(is_rapid_missing, clip(age(as_of) - 35, -30, 50)),
        clip(rating - 2000, -1000, 1000),
        *age_features(age(as_of)),
    ]
    predicted_gap = fit_linear(
        rated_players.filter("split = 'train'"), features, blitz_gap
    )
    return rated_players.select(
        "player_id", "split", "elo_blitz", (rating + predicted_gap).alias("estimate")
    )
