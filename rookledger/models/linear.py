"""Ridge regression from column expressions to a column expression, and features for it."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
)

# The ages between which a model may bend, closest where young players stop improving.
_AGE_KNOTS = (4, 12, 16, 19, 21, 25, 35, 45, 60, 100)
_RIDGE_PENALTY = 0.1


def clip(value: Column, low: float, high: float) -> Column:
    """``value`` held between the bounds, so that one implausible row cannot bend a fit."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def age_features(age: Column) -> list[Column]:
    """A piecewise linear curve over age, and a flag for an unknown or implausible age."""
    plausible = when(age.between(_AGE_KNOTS[0], _AGE_KNOTS[-1]), age)
    years_in = [
        clip(plausible - low, 0, high - low) for low, high in pairwise(_AGE_KNOTS)
    ]
    return [plausible.isNull(), *years_in]


def to_numeric_features(features: Sequence[Column]) -> list[Column]:
    """Features as doubles, with 0 for null."""
    return [coalesce(feature.cast("double"), lit(0.0)) for feature in features]


def weighted_sum(
    features: Sequence[Column], weights: Sequence[float], offset: float
) -> Column:
    """A fitted linear model as an expression, which scores rows in generated code."""
    terms = (feature * float(weight) for feature, weight in zip(features, weights))
    return sum(terms, lit(float(offset)))


def fit_linear(
    training: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit ``target`` in one pass over ``training``, and return the prediction.

    One made-up row of zeros is added, so that without any training rows the prediction is 0.
    """
    numbers = to_numeric_features(features)
    examples = training.select(
        array(*numbers).alias("x"), target.cast("double").alias("label")
    )
    neutral = training.sparkSession.range(0, 1, numPartitions=1).select(
        array_repeat(lit(0.0), len(numbers)), lit(0.0)
    )
    vectors = examples.union(neutral).select(
        array_to_vector(col("x")).alias("features"), "label"
    )
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(vectors)
    return weighted_sum(numbers, model.coefficients, model.intercept)
