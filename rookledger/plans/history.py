"""Jobs that track ratings, ranks, titles and federations over time."""

from pyspark.sql import DataFrame, SparkSession

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators import careers, history, norms
from rookledger.operators.rating_lists import rating_lists
from rookledger.schemas import conform_to_schema
from rookledger.sources.database import publish_table, read_table, read_tables
from rookledger.sources.scratch import cleaning_up


def latest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows for each player's latest month."""
    return history.latest_rankings(read_table(spark, data_dir, "rankings"))


def top_latest_ratings(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the highest ratings among the players' latest history rows."""
    return history.top_latest_ratings(
        *read_tables(spark, data_dir, "rankings", "players"), limit
    )


def yearly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's highest rating, lowest rating and rating range per year."""
    return history.yearly_progress(read_table(spark, data_dir, "rankings"))


def top_yearly_progress(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_AS_OF.year, limit: int = 10
) -> DataFrame:
    """Return the players with the widest rating range in ``year``."""
    tables = read_tables(spark, data_dir, "rankings", "players")
    return history.top_yearly_progress(*tables, year, limit)


def rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly rating with its 12-month average, running peak and yearly gain."""
    return history.rating_trends(read_table(spark, data_dir, "rankings"))


def rating_diff(
    spark: SparkSession, data_dir: str, max_gap: int | None = None
) -> DataFrame:
    """Return each player's rating gain from every month to every later month."""
    return history.rating_diff(
        *read_tables(spark, data_dir, "rankings", "players"), max_gap
    )


def rank_diff(
    spark: SparkSession, data_dir: str, cross_year: bool = False
) -> DataFrame:
    """Return each player's month-over-month rank gain, within the same year by default."""
    rankings, players = read_tables(spark, data_dir, "rankings", "players")
    return history.rank_diff(
        history.compute_monthly_ranks(rankings, players), players, cross_year
    )


def big_movers(
    spark: SparkSession, data_dir: str, min_gain: int = 50, min_places: int = 10
) -> DataFrame:
    """Return all month ranges where a player gained ``min_gain`` points and ``min_places`` ranks."""
    rankings, players = read_tables(spark, data_dir, "rankings", "players")
    ranked = history.compute_monthly_ranks(rankings, players)
    return history.big_movers(ranked, players, min_gain, min_places)


def monthly_movers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the largest month-over-month rating gains for each month."""
    return history.monthly_movers(
        *read_tables(spark, data_dir, "rankings", "players"), limit
    )


def publish_rating_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly standard, rapid and blitz lists, with ranks, gains and games played.

    The ``rating_lists`` table is fully overwritten, and is partitioned by time control and month.
    """
    with cleaning_up():
        lists = rating_lists(
            *read_tables(spark, data_dir, "rankings", "players", "games")
        )
        return conform_to_schema(
            publish_table(lists, output_dir, "rating_lists"), "rating_lists"
        )


def federation_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``federations``: each country's members, transfers and average rating per list."""
    with cleaning_up():
        membership = careers.federation_membership(
            read_table(spark, data_dir, "players_import")
        )
        return publish_table(membership, output_dir, "federations")


def federation_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a log of every country change between the monthly player lists."""
    changes = careers.federation_changes(read_table(spark, data_dir, "players_import"))
    return publish_table(changes, output_dir, "federation_changes")


def title_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the periods during which each player held each title, according to the monthly lists."""
    periods = careers.title_history(read_table(spark, data_dir, "players_import"))
    return publish_table(periods, output_dir, "title_history")


def title_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournament results that qualify as title norms, with progress toward the title."""
    tables = read_tables(spark, data_dir, "games", "players", "rankings", "tournaments")
    return norms.compute_title_norms(*tables)
