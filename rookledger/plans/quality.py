"""Data quality checks that report violations in the stored tables without repairing them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rookledger.operators import quality, rules
from rookledger.schemas import RECORD_SCHEMAS
from rookledger.session import run_concurrently
from rookledger.sources.database import Database, read_table, read_tables
from rookledger.sources.scratch import materialize

_GAME_ID_COLUMNS = ["game_id", "tournament_id", "white_id", "black_id"]


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid results, self-play games and imported players with no name."""
    return quality.find_domain_violations(
        *read_tables(spark, data_dir, "games", "players_import")
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with duplicate registrations for a tournament or ratings for a month."""
    return quality.find_unique_key_violations(
        *read_tables(spark, data_dir, "registrations", "rankings")
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations in games, registrations and the rating history."""
    tables = dict(zip(RECORD_SCHEMAS, read_tables(spark, data_dir, *RECORD_SCHEMAS)))
    return quality.find_foreign_key_violations(tables)


def duplicate_pgn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with duplicate PGN text."""
    return quality.duplicate_pgn(read_table(spark, data_dir, "games"))


def stale_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose current rating differs from their latest monthly rating."""
    return quality.stale_current_ratings(
        *read_tables(spark, data_dir, "rankings", "players")
    )


def validate_game_registrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that both players of every stored game are registered for its tournament.

    Bulk loads skip this rule. Games are written to ``accepted_games``, or with their verdict to
    ``quarantined_games``. With ``strict``, any rejected game fails the job before any write.
    """
    games, registrations = read_tables(spark, data_dir, "games", "registrations")
    # Validate only the id columns. The PGN text is not read until the games are written.
    rejected = rules.with_verdict(games.select(*_GAME_ID_COLUMNS), registrations)
    rejected = materialize(rejected.filter(col("verdict") != rules.ACCEPTED))
    if strict:
        rules.require_accepted(rejected)
    db = Database.for_output(spark, output_dir)
    verdicts = rejected.select("game_id", "verdict")
    accepted, quarantined = run_concurrently(
        spark,
        partial(
            db.replace, "accepted_games", games.join(verdicts, "game_id", "left_anti")
        ),
        partial(db.replace, "quarantined_games", games.join(verdicts, "game_id")),
    )
    db.commit()
    validated = accepted.withColumn("verdict", lit(rules.ACCEPTED)).unionByName(
        quarantined
    )
    return validated.select(*_GAME_ID_COLUMNS, "verdict")
