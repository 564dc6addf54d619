"""Streaming jobs on the game submissions feed, where rows can be duplicated or weeks late."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_from_unix_date, lit

from rookledger.functions.periods import utc_day_number
from rookledger.functions.results import white_score
from rookledger.operators.keyed import first_per_key, build_id_filter
from rookledger.operators.rules import (
    ACCEPTED,
    DETAIL_COLUMNS,
    RECORDED,
    with_details,
    with_verdict,
)
from rookledger.operators.standings import (
    compute_pair_totals,
    update_scores,
    build_standings,
)
from rookledger.schemas import LOOKUP_SORT_COLUMNS
from rookledger.session import run_concurrently
from rookledger.sources.database import Database
from rookledger.sources.scratch import cleaning_up, materialize
from rookledger.streaming.runner import (
    FILES_PER_BATCH,
    read_feed,
    run_stream,
    fingerprint_paths,
)

_IDENTITY_COLUMNS = ["submission_id", "submitted_at"]
_RESULT_COLUMNS = ["tournament_id", "white_id", "black_id", "result"]


def stream_game_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Route incoming games to ``accepted_submissions`` or ``quarantined_submissions``.

    Each submission is validated once, against the registrations stored when its batch runs.
    """
    source = Database(spark, data_dir)
    db = Database.for_output(spark, output_dir)

    def validate(new_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        source.catch_up()
        tournament_filter = build_id_filter(batch_df.select("tournament_id"))
        return with_verdict(new_df, tournament_filter(source.table("registrations")))

    def route_submissions(validated_df: DataFrame, batch_df: DataFrame) -> None:
        is_accepted = col("verdict") == ACCEPTED
        accepted_df, rejected_df = (
            with_details(validated_df.filter(condition), batch_df)
            for condition in (is_accepted, ~is_accepted)
        )
        run_concurrently(
            spark,
            partial(db.append, "accepted_submissions", accepted_df),
            partial(db.append, "quarantined_submissions", rejected_df),
        )

    feed_df = read_feed(spark, data_dir, "game_submissions", files_per_batch)
    _run_deduplicated_stream(
        feed_df, db, "game_validation", route_submissions, every, validate
    )
    verdicts_df = db.table("accepted_submissions").union(
        db.table("quarantined_submissions")
    )
    return verdicts_df.select(
        "submission_id", "tournament_id", "white_id", "black_id", "verdict"
    )


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Incrementally update ``live_standings`` for every tournament with submitted results.

    ``live_pairs`` holds points per tournament and pairing, and ``live_scores`` holds points per
    player. A tournament's stored games are backfilled into both once. Each batch then updates only
    the scores of its players and their previous opponents, and re-ranks the affected tournaments.

    If the stored games, players or registrations change, all results so far are revalidated and
    rescored, even if no new file has arrived. The standings therefore always match a full
    recompute, and a result that has since been recorded as a game counts only as that game.
    """
    source = Database(spark, data_dir)
    db = Database.for_output(spark, output_dir)

    def update_standings(new_df: DataFrame, _batch_df: DataFrame) -> None:
        standings = _LiveStandings(source, db)
        appended_df = db.append("live_results", new_df)
        if standings.is_outdated():
            standings.rebuild()
        else:
            standings.add(appended_df)

    if (
        db.has("live_results")
        and (existing_standings := _LiveStandings(source, db)).is_outdated()
    ):
        with cleaning_up():
            existing_standings.rebuild()
        db.commit()
    feed_df = read_feed(spark, data_dir, "game_submissions", files_per_batch)
    results_df = feed_df.select(*_IDENTITY_COLUMNS, *_RESULT_COLUMNS)
    _run_deduplicated_stream(results_df, db, "standings", update_standings, every)
    return db.table("live_standings")


def stream_daily_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Maintain ``daily_results``, the submission counts by result type and UTC day."""
    db = Database.for_output(spark, output_dir)
    score = white_score()
    count_conditions = {
        "nb": lit(True),
        "white_wins": score == 1,
        "black_wins": score == 0,
        "draws": score == 0.5,
        "other_results": score.isNull(),
    }

    def update_daily_totals(new_df: DataFrame, _batch_df: DataFrame) -> None:
        count_exprs = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        new_counts_df = new_df.groupBy(date_from_unix_date("day_no")).agg(*count_exprs)
        combined_df = db.table("daily_results").union(new_counts_df)
        totals_df = combined_df.groupBy("submitted_on").agg(
            *[F.sum(name).alias(name) for name in count_conditions]
        )
        db.replace("daily_results", totals_df)

    feed_df = read_feed(spark, data_dir, "game_submissions", files_per_batch)
    _run_deduplicated_stream(
        feed_df.select(*_IDENTITY_COLUMNS, "result"),
        db,
        "daily_results",
        update_daily_totals,
        every,
    )
    return db.table("daily_results")


class _LiveStandings:
    """Keeps the live tables in ``db`` in sync with the latest snapshot of ``source``."""

    def __init__(self, source: Database, db: Database):
        source.catch_up()
        source_tables = source.tables(
            "registrations", "games", "players", "submission_log"
        )
        self._db, (self._registrations, self._games, self._players, self._log) = (
            db,
            source_tables,
        )
        self._version = fingerprint_paths(
            [file for table in source_tables for file in table.inputFiles()]
        )

    def is_outdated(self) -> bool:
        """Return whether the live tables were built from a different source snapshot."""
        return self._db.table("live_basis").head() != (self._version,)

    def rebuild(self) -> None:
        """Recompute the live tables from all results received so far."""
        db = self._db
        for name in ("live_pairs", "live_scores", "live_standings"):
            db.clear(name)
        db.replace(
            "live_basis", db.spark.range(1).select(lit(self._version).alias("version"))
        )
        self.add(db.table("live_results"))

    def add(self, results_df: DataFrame) -> None:
        """Validate results not yet counted and apply the accepted ones to the live tables."""
        db, key_columns = self._db, ["tournament_id"]
        registrations_df = self._registrations.transform(
            build_id_filter(results_df.select(*key_columns))
        )
        accepted_df = materialize(
            with_verdict(results_df, registrations_df).filter(
                col("verdict") == ACCEPTED
            )
        )
        tournament_filter = build_id_filter(accepted_df.select(*key_columns))
        totals_df, scores_df = map(
            tournament_filter, db.tables("live_pairs", "live_scores")
        )

        recorded_df = self._log.filter(col("status") == RECORDED)
        unrecorded_df = accepted_df.join(
            recorded_df, "submission_id", "left_anti"
        ).select(*_RESULT_COLUMNS)
        new_tournaments_df = (
            accepted_df.select(*key_columns)
            .distinct()
            .subtract(totals_df.select(*key_columns).distinct())
        )
        backfill_df = self._games.transform(build_id_filter(new_tournaments_df)).select(
            *_RESULT_COLUMNS
        )
        new_pairs_df = db.append(
            "live_pairs", compute_pair_totals(unrecorded_df.union(backfill_df))
        )

        scores_df = materialize(
            update_scores(new_pairs_df, scores_df, totals_df, self._players)
        )
        standings_df = materialize(
            build_standings(scores_df.filter("sb_score IS NOT NULL"), self._players)
        )
        run_concurrently(
            db.spark,
            partial(db.upsert, "live_scores", scores_df, key_columns),
            partial(db.upsert, "live_standings", standings_df, key_columns),
        )


def _run_deduplicated_stream(
    feed_df: DataFrame,
    db: Database,
    name: str,
    write_batch: Callable[[DataFrame, DataFrame], None],
    every: float | None,
    validate: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda new_df, _batch_df: new_df,
) -> None:
    """Run the stream, calling ``write_batch`` with the unseen submissions and their full batch.

    The submissions exclude the large ``DETAIL_COLUMNS`` and include any columns ``validate`` adds.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of
    ``dropDuplicates``, which would also shuffle all duplicates of a row to one task. Seen ids are
    stored in a table instead, sorted by day. A duplicate has the same timestamp as its original,
    so each batch looks up only the days it contains.
    """
    seen_table = f"seen_by_{name}"
    key_columns = ["submission_id"]

    def process_batch(batch_df: DataFrame) -> None:
        new_df = first_per_key(batch_df.drop(*DETAIL_COLUMNS), key_columns, key_columns)
        if db.has(seen_table):
            seen_df = db.table(seen_table).transform(
                build_id_filter(batch_df.select("day_no"))
            )
            new_df = new_df.join(seen_df, key_columns, "left_anti")
        new_df = materialize(validate(new_df, batch_df))
        append_seen_ids = partial(
            db.append,
            seen_table,
            new_df.sortWithinPartitions(*LOOKUP_SORT_COLUMNS[seen_table]),
        )
        run_concurrently(
            db.spark, partial(write_batch, new_df, batch_df), append_seen_ids
        )

    dated_df = feed_df.withColumn("day_no", utc_day_number("submitted_at"))
    run_stream(dated_df, db, name, process_batch, every=every)
