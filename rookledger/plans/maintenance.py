"""Jobs that modify the stored tables. Each job commits once and is idempotent."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rookledger.federation import Federation
from rookledger.functions.periods import DEFAULT_AS_OF, is_month_of
from rookledger.operators import edits, imports
from rookledger.operators.keyed import flag_matches
from rookledger.sources.database import Database


@contextmanager
def changing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: datetime = DEFAULT_AS_OF,
) -> Iterator[tuple[Federation, Database]]:
    """Open a transaction that commits atomically if the block exits without an error."""
    db = Database.for_output(spark, output_dir, data_dir)
    yield Federation(db, as_of), db
    db.commit()


def add_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert requested players. A duplicate id, missing id or missing name rejects the batch.

    Returns all players. Rejection reasons are written to ``request_log``.
    """
    with changing(spark, data_dir, output_dir) as (federation, db):
        existing = db.table("players")
        return _union_with_new_flag(
            existing, federation.add_players(db.table("change_requests"))
        )


def add_tournaments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert requested tournaments, generating missing ids. A duplicate id rejects the batch.

    Returns all tournaments. Rejection reasons are written to ``request_log``.
    """
    with changing(spark, data_dir, output_dir) as (federation, db):
        existing = db.table("tournaments")
        return _union_with_new_flag(
            existing, federation.add_tournaments(db.table("change_requests"))
        )


def rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert batches that were or would be rejected, with the reason for each."""
    db = Database(spark, data_dir)
    return Federation(db).rejected_batches(db.table("change_requests"))


def seed_top_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seeds: int = 8
) -> DataFrame:
    """Register the top ``seeds`` players for requested tournaments. Returns all registrations."""
    with changing(spark, data_dir, output_dir) as (federation, db):
        existing = db.table("registrations")
        return _union_with_new_flag(
            existing, federation.seed_top_players(db.table("change_requests"), seeds)
        )


def adjust_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply requested rating corrections. Returns every player's rating before and after."""
    with changing(spark, data_dir, output_dir) as (federation, db):
        adjusted = federation.adjust_ratings(db.table("change_requests"))
        return adjusted.select("player_id", "old_rating", "rating")


def withdraw_registration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete withdrawn tournament registrations. Returns the remaining registrations."""
    with changing(spark, data_dir, output_dir) as (federation, db):
        federation.withdraw(db.table("change_requests"))
        return db.table("registrations")


def delete_tournament(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete requested tournaments but keep their games. Returns the full audit log."""
    with changing(spark, data_dir, output_dir, as_of) as (federation, db):
        federation.delete_tournaments(db.table("change_requests"))
        return db.table("deletions_log")


def log_tournament_deletes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete requested tournaments. Returns the new audit rows with orphaned row counts."""
    with changing(spark, data_dir, output_dir, as_of) as (federation, db):
        audit_rows = federation.delete_tournaments(db.table("change_requests"))
        return edits.with_orphan_counts(
            audit_rows, *db.tables("registrations", "games")
        )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete requested tournaments and players with their dependent rows. Returns the deletions."""
    with changing(spark, data_dir, output_dir, as_of) as (federation, db):
        return federation.cascade_delete(db.table("change_requests"))


def purge_orphan_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find players with no rating history or games, and delete them if no id is ambiguous."""
    with changing(spark, data_dir, output_dir) as (federation, _):
        return federation.purge_orphans()


def record_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Validate submitted games, assign ids, insert them and archive the month's ratings.

    Returns the status of every submission, including those from earlier runs.
    """
    with changing(spark, data_dir, output_dir, as_of) as (federation, db):
        federation.record_games(db.table("game_submissions"))
        return db.table("submission_log")


def add_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Record submitted games and return the updated games table."""
    with changing(spark, data_dir, output_dir, as_of) as (federation, db):
        federation.record_games(db.table("game_submissions"))
        return db.table("games")


def archive_on_game(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Record submitted games, archiving the month if any is new. Returns the month's history."""
    with changing(spark, data_dir, output_dir, as_of) as (federation, db):
        federation.record_games(db.table("game_submissions"))
        return db.table("rankings").filter(is_month_of(as_of))


def archive_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Snapshot current ratings for players with no history row this month. Returns the new rows."""
    with changing(spark, data_dir, output_dir, as_of) as (federation, _):
        return federation.archive_month()


def insert_or_ignore_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new players from the monthly lists, skipping existing ids. Returns all players."""
    with changing(spark, data_dir, output_dir) as (federation, db):
        existing = db.table("players")
        return _union_with_new_flag(
            existing, federation.insert_listed_players(db.table("players_import"))
        )


def upsert_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each player's latest imported record. Returns all players with their change type."""
    with changing(spark, data_dir, output_dir) as (_, db):
        before = db.table("players")
        after = db.replace(
            "players", imports.upsert_players(before, db.table("players_import"))
        )
        return imports.classify_changes(before, after, "player_id")


def merge_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert incoming ratings for months missing from the history. Returns the full history."""
    with changing(spark, data_dir, output_dir) as (federation, db):
        existing = db.table("rankings")
        inserted = federation.merge_rankings(db.table("rankings_import"))
        return _union_with_new_flag(existing, inserted).drop("rank")


def sync_current_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming ratings to the history and set each player's current rating to the latest."""
    with changing(spark, data_dir, output_dir) as (federation, db):
        synced = federation.record_ratings(db.table("rankings_import"))
        return synced.select("player_id", "old_rating", "rating", "applied_arrival_no")


def monthly_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monthly import: insert new players, append history and refresh current ratings."""
    with changing(spark, data_dir, output_dir) as (federation, db):
        inserted = federation.insert_listed_players(db.table("players_import"))
        synced = federation.record_ratings(db.table("rankings_import"), known_only=True)
        return flag_matches(synced, inserted.select("player_id"), "is_new").select(
            "player_id", "name", "country", "rating", "is_new", "history_added"
        )


def _union_with_new_flag(existing: DataFrame, inserted: DataFrame) -> DataFrame:
    return existing.withColumn("is_new", lit(False)).union(
        inserted.withColumn("is_new", lit(True))
    )
