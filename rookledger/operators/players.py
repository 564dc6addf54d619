"""Leaderboards and statistics for the players table.

String comparisons are case- and whitespace-sensitive, and birth years are not validated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, greatest, lit, struct

from rookledger.functions.periods import age
from rookledger.operators.keyed import skew_join
from rookledger.operators.ranking import (
    leaderboard_order,
    count_preceding,
    top_per_group,
)

WOMAN, MAN = "F", "M"
JUNIOR_AGE_LIMIT = 20
STRONG_COUNTRY_RATING = 2400


def best(df: DataFrame, limit: int | None, metric_col: str = "rating") -> DataFrame:
    """Sort by ``metric_col`` descending and return the top ``limit`` rows, or all if it is None."""
    ordered = df.orderBy(*leaderboard_order(metric_col))
    return ordered if limit is None else ordered.limit(limit)


def has_country() -> Column:
    """Return whether a player's country is neither null nor empty."""
    return col("country") != ""


def top_players(
    players: DataFrame, limit: int = 10, gender: str | None = None
) -> DataFrame:
    """Return the top players by standard rating (nulls last), optionally filtered by gender."""
    if gender is not None:
        players = players.filter(col("gender") == gender)
    return best(players.select("player_id", "name", "rating"), limit)


def top_juniors(
    players: DataFrame, as_of: date, limit: int = 5, age_limit: int = JUNIOR_AGE_LIMIT
) -> DataFrame:
    """Return the top-rated players younger than ``age_limit``, with their age."""
    juniors = players.filter(col("birth_year") > as_of.year - age_limit)
    return best(
        juniors.select(
            "player_id", "name", "rating", age(as_of).cast("int").alias("age")
        ),
        limit,
    )


def get_speed_leaderboard(
    players: DataFrame,
    rating_col: str,
    limit: int | None = None,
    with_unrated: bool = False,
) -> DataFrame:
    """Sort players by ``elo_blitz`` or ``elo_rapid``, excluding nulls unless ``with_unrated``."""
    eligible = players if with_unrated else players.filter(col(rating_col).isNotNull())
    return best(eligible.select("player_id", "name", rating_col), limit, rating_col)


def country_leaders(players: DataFrame) -> DataFrame:
    """Return the top-rated player per country. Empty and null countries each form a group."""
    df = players.select("country", "player_id", "name", "rating")
    return top_per_group(df, ["country"], leaderboard_order(), 1)


def top_country_leaders(players: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-rated country leaders."""
    return best(country_leaders(players), limit)


def title_counts(players: DataFrame) -> DataFrame:
    """Count players per title, most frequent first. Untitled players form their own group."""
    return (
        players.groupBy("title")
        .agg(count("*").alias("nb"))
        .orderBy(desc("nb"), "title")
    )


def average_age(players: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the mean age of the players whose birth year is known."""
    return players.agg(avg(age(as_of)).alias("age_moyen"))


def age_buckets(players: DataFrame, as_of: date, width: int = 10) -> DataFrame:
    """Count players per ``width``-year age bucket, youngest first. Ages are truncated toward 0."""
    bucket = (age(as_of) - age(as_of) % width).cast("int").alias("tranche")
    counts = (
        players.filter("birth_year IS NOT NULL")
        .groupBy(bucket)
        .agg(count("*").alias("nb"))
    )
    return counts.orderBy("tranche")


def country_average(players: DataFrame) -> DataFrame:
    """Return the mean standard rating per country, or null if none of its players is rated."""
    return (
        players.filter(has_country())
        .groupBy("country")
        .agg(avg("rating").alias("elo_moyen"))
    )


def strong_countries(
    players: DataFrame, min_rating: int = STRONG_COUNTRY_RATING
) -> DataFrame:
    """Return the countries with a mean rating of at least ``min_rating``, highest first."""
    qualifying = country_average(players).filter(col("elo_moyen") >= min_rating)
    return qualifying.orderBy(desc("elo_moyen"), "country")


def with_percentile(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``percentile``: the fraction of other players rated strictly below the row's rating.

    Equivalent to ``percent_rank`` with nulls first, but computed from a rating histogram, which
    has only a few thousand rows regardless of the number of players.
    """
    rating_key = struct("rating")
    lower_count = count_preceding("count", [], ["level"])
    other_count = greatest(F.sum("count").over(Window.partitionBy()) - 1, lit(1))
    histogram = players.groupBy(rating_key.alias("level")).count()
    percentiles = histogram.select(
        "level", (lower_count / other_count).alias("percentile")
    )
    return skew_join(
        df.withColumn("level", rating_key), percentiles, ["level"], "left"
    ).drop("level")


def rating_percentile(players: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top-rated players with their percentile among all players."""
    return best(with_percentile(top_players(players, limit), players), limit)
