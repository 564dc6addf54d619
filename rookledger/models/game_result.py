"""The chances of a White win, a draw and a Black win."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lit,
    lower,
    rint,
    trim,
)

from rookledger.functions.elo import SCALE
from rookledger.functions.results import is_ratable, normalize_result, white_score
from rookledger.models.linear import to_numeric_features, clip, weighted_sum
from rookledger.operators.list_ratings import with_list_ratings
from rookledger.sources.scratch import materialize

# The output column of each class. A game's class is twice White's score.
_PROBABILITY_COLUMNS = ("p_black", "p_draw", "p_white")

_TYPICAL_RATING = 2000


def predict_game_result(
    games: DataFrame, rankings: DataFrame, first_day: date
) -> DataFrame:
    """The three chances of every finished game from ``first_day`` on, learnt from earlier ones.

    A multinomial logistic model sees the gap and level of the list ratings then in force, and the
    time control. Training games are first counted per combination of these, so the optimizer's
    many passes read a table whose size does not depend on the number of games.
    """
    day = col("game_date")
    rated = materialize(
        with_list_ratings(
            games.filter(is_ratable() & day.isNotNull()), rankings
        ).select(
            "game_id",
            "game_date",
            "result",
            "termination",
            "white_rating",
            "black_rating",
        )
    )
    earlier = rated.filter(day < first_day)
    later = rated.filter(day >= first_day)

    features = to_numeric_features(_features())
    model = LogisticRegression(
        family="multinomial", weightCol="games", regParam=1e-4, tol=1e-4
    )
    fitted = model.fit(_build_weighted_examples(earlier, features))
    odds = [
        exp(clip(weighted_sum(features, weights, offset), -10, 10))
        for weights, offset in zip(
            fitted.coefficientMatrix.toArray(), fitted.interceptVector
        )
    ]
    scored = later.withColumns(
        {"result": normalize_result(), **dict(zip(_PROBABILITY_COLUMNS, odds))}
    )
    total = " + ".join(_PROBABILITY_COLUMNS)
    return scored.selectExpr(
        "game_id",
        "result",
        *[f"{name} / ({total}) AS {name}" for name in reversed(_PROBABILITY_COLUMNS)],
    )


def _features() -> list[Column]:
    """Features on a coarse grid: the gap in steps of 20 points and the level in steps of 100."""
    white, black = (
        clip(coalesce(rating, lit(_TYPICAL_RATING)), 1000, 3000)
        for rating in ("white_rating", "black_rating")
    )
    gap = clip(rint((white - black) / 20) * 20 / SCALE, -2, 2)
    level = rint(((white + black) / 2 - _TYPICAL_RATING) / 100) * 100 / SCALE
    time_control = lower(trim("termination"))
    return [
        gap,
        F.abs(gap),
        level,
        col("white_rating").isNull(),
        col("black_rating").isNull(),
        time_control == "rapide",
        time_control == "blitz",
    ]


def _build_weighted_examples(games: DataFrame, features: list[Column]) -> DataFrame:
    """Games per feature values and class, plus one made-up game per class, so none is absent."""
    names = [f"x{i}" for i in range(len(features))]
    real = games.select(*features, white_score() * 2).toDF(*names, "label")
    made_up = games.sparkSession.range(
        0, len(_PROBABILITY_COLUMNS), numPartitions=1
    ).select(*[lit(0.0)] * len(names), col("id").cast("double"))
    cells = real.union(made_up).groupBy(*names, "label")
    counted = materialize(cells.agg(count("*").alias("games")))
    return counted.select(
        array_to_vector(array(*names)).alias("features"), "label", "games"
    )
