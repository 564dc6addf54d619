"""Summaries per player, country and tournament, and approximate statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators import reports, sketches
from rookledger.sources.database import read_table, read_tables


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each player's ranks, percentile, record, form, peak and tournaments entered."""
    tables = read_tables(
        spark, data_dir, "players", "games", "rankings", "registrations"
    )
    return reports.player_profile(*tables)


def country_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarise each country's players by category, top player and hosted tournaments."""
    return reports.country_report(
        *read_tables(spark, data_dir, "players", "tournaments"), as_of
    )


def tournament_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tournament's entrants, unpaid fees, no-shows, strength, games and winner."""
    tables = read_tables(
        spark, data_dir, "tournaments", "registrations", "games", "players"
    )
    return reports.tournament_report(*tables)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six quantiles per monthly rating list to track the distribution over time."""
    return sketches.rating_quantiles(read_table(spark, data_dir, "rankings"))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active players per month, per year and overall."""
    return sketches.active_players(read_table(spark, data_dir, "games"))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents per player."""
    return sketches.distinct_opponents(read_table(spark, data_dir, "games"))
