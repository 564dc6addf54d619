"""Player leaderboards and statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators import players
from rookledger.sources.database import read_table


def top_players(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top players by standard rating."""
    return players.top_players(read_table(spark, data_dir, "players"), limit)


def top_women(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top women by standard rating."""
    return players.top_players(
        read_table(spark, data_dir, "players"), limit, players.WOMAN
    )


def top_men(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top men by standard rating."""
    return players.top_players(
        read_table(spark, data_dir, "players"), limit, players.MAN
    )


def top_juniors(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, limit: int = 5
) -> DataFrame:
    """Return the top players under 20, with their age."""
    return players.top_juniors(read_table(spark, data_dir, "players"), as_of, limit)


def top_blitz(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top players by blitz rating."""
    return players.get_speed_leaderboard(
        read_table(spark, data_dir, "players"), "elo_blitz", limit
    )


def top_rapid(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top players by rapid rating."""
    return players.get_speed_leaderboard(
        read_table(spark, data_dir, "players"), "elo_rapid", limit
    )


def country_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top player in each country."""
    return players.country_leaders(read_table(spark, data_dir, "players"))


def top_country_leaders(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the highest-rated country leaders."""
    return players.top_country_leaders(read_table(spark, data_dir, "players"), limit)


def rating_percentile(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top players with their percentile rank among all players."""
    return players.rating_percentile(read_table(spark, data_dir, "players"), limit)


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per title, sorted by descending count."""
    return players.title_counts(read_table(spark, data_dir, "players"))


def average_age(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the mean age of players with a known birth year."""
    return players.average_age(read_table(spark, data_dir, "players"), as_of)


def age_buckets(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, width: int = 10
) -> DataFrame:
    """Count players per age bucket of ``width`` years."""
    return players.age_buckets(read_table(spark, data_dir, "players"), as_of, width)


def country_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean standard rating per country."""
    return players.country_average(read_table(spark, data_dir, "players"))


def strong_countries(
    spark: SparkSession, data_dir: str, minimum: int = players.STRONG_COUNTRY_RATING
) -> DataFrame:
    """Return countries with a mean rating of at least ``minimum`` (default 2400), highest first."""
    return players.strong_countries(read_table(spark, data_dir, "players"), minimum)
