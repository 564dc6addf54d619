"""Repair constraint violations introduced by bulk loads that skipped validation."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rookledger.operators import repair
from rookledger.schemas import RECORD_SCHEMAS
from rookledger.session import run_concurrently
from rookledger.sources.database import Database
from rookledger.sources.scratch import cleaning_up, materialize


def enforce_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove rows that violate a unique key, foreign key or game rule, then purge orphan players.

    Each removed row is appended in full to ``removed_<table>`` with its first rejection reason.
    The written tables are audited before a single commit. Returns the rows removed by this run.
    """
    db = Database.for_output(spark, output_dir, data_dir)

    def write_results(table: str, validated_df: DataFrame) -> DataFrame:
        db.replace(table, repair.get_valid_rows(validated_df), are_new=False)
        removed = db.append(f"removed_{table}", repair.get_rejected_rows(validated_df))
        return removed.withColumn("table_name", lit(table))

    with cleaning_up():
        validated = _validate_tables(spark, _read_record_tables(db))
        reports = run_concurrently(
            spark, *[partial(write_results, *item) for item in validated.items()]
        )
    violations = repair.find_violations(_read_record_tables(db))
    audit_results = run_concurrently(spark, *[df.isEmpty for df in violations.values()])
    if failed := [
        name for name, passed in zip(violations, audit_results) if not passed
    ]:
        raise RuntimeError(f"the repaired tables fail the audit of {', '.join(failed)}")
    db.commit()
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    ).select(
        "table_name",
        "tournament_id",
        "player_id",
        "game_id",
        "year",
        "month",
        "rating",
        "registration_date",
        "reason",
    )


def _read_record_tables(db: Database) -> repair.Tables:
    return {name: db.table(name) for name in RECORD_SCHEMAS}


def _validate_tables(spark: SparkSession, tables: repair.Tables) -> repair.Tables:
    registrations, rankings = run_concurrently(
        spark,
        partial(repair.judge_registrations, tables),
        partial(repair.judge_rankings, tables),
    )
    games = repair.validate_games(tables, repair.get_valid_rows(registrations))
    valid_dfs = repair.get_valid_rows(rankings), repair.get_valid_rows(games)
    orphan_ids = materialize(repair.find_orphan_ids(tables["players"], *valid_dfs))
    return {
        "players": repair.purge(repair.with_null_reason(tables["players"]), orphan_ids),
        "rankings": rankings,
        "tournaments": repair.with_null_reason(tables["tournaments"]),
        "registrations": repair.purge(registrations, orphan_ids),
        "games": games,
    }
