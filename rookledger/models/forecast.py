"""Player rating forecasts over a horizon of several months."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from rookledger.models.linear import age_features, clip, fit_linear
from rookledger.operators.history import get_calendar_month_ratings
from rookledger.operators.players import JUNIOR_AGE_LIMIT
from rookledger.sources.scratch import materialize

_MAX_RATING_CHANGE = 300


def forecast_rating(
    rankings: DataFrame, players: DataFrame, last_list_date: date, months_ahead: int = 6
) -> DataFrame:
    """Return a rating ``forecast`` for every stored player listed in ``last_list_date``'s month.

    Trains on every ``months_ahead``-month interval that ended by that month, using the player's age
    and their rating relative to its moving averages. ``actual_rating`` is included for evaluation
    only and does not affect the forecast.
    """
    cutoff_month = last_list_date.year * 12 + last_list_date.month - 1
    monthly_ratings = get_calendar_month_ratings(rankings).filter(
        col("month_no") <= cutoff_month + months_ahead
    )
    window = Window.partitionBy("player_id").orderBy("month_no")
    rating = col("rating").cast("double")
    examples = materialize(
        monthly_ratings.join(
            players.select("player_id", "birth_year"), "player_id"
        ).select(
            "player_id",
            "month_no",
            "rating",
            (col("year").cast("long") - col("birth_year")).alias("age"),
            (rating - avg("rating").over(window.rangeBetween(-3, 0))).alias(
                "short_trend"
            ),
            (rating - avg("rating").over(window.rangeBetween(-9, 0))).alias(
                "long_trend"
            ),
            F.max("rating")
            .over(window.rangeBetween(months_ahead, months_ahead))
            .alias("later"),
        )
    )
    short_trend, long_trend, rating_change = (
        clip(value, -_MAX_RATING_CHANGE, _MAX_RATING_CHANGE)
        for value in (col("short_trend"), col("long_trend"), col("later") - rating)
    )
    is_junior = col("age") < JUNIOR_AGE_LIMIT
    features = [
        short_trend,
        long_trend,
        when(is_junior, short_trend),
        when(is_junior, long_trend),
        *age_features(col("age")),
    ]
    train_df = examples.filter(col("month_no") + months_ahead <= cutoff_month).dropna(
        subset="later"
    )
    forecast = rating + fit_linear(train_df, features, rating_change)
    return examples.filter(col("month_no") == cutoff_month).select(
        "player_id",
        col("rating").alias("last_rating"),
        col("later").alias("actual_rating"),
        forecast.alias("forecast"),
    )
