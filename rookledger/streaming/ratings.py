"""Streaming jobs that incrementally update current ratings and the monthly archive."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rookledger.federation import Federation
from rookledger.functions.periods import DEFAULT_AS_OF, is_month_of
from rookledger.operators.history import flag_superseded, get_latest_months
from rookledger.operators.imports import (
    dated_arrivals,
    get_latest_incoming_ratings,
    set_ratings,
)
from rookledger.operators.keyed import flag_matches, build_id_filter
from rookledger.session import run_concurrently
from rookledger.sources.database import Database
from rookledger.sources.scratch import materialize
from rookledger.streaming.runner import (
    FILES_PER_BATCH,
    get_watch_paths,
    stream_new_games,
    watch_paths,
    read_feed,
    run_stream,
)


def stream_current_rating(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Merge each player's latest incoming rating into the players table.

    The state holds one row per player, so late data for an older month never overwrites a newer
    rating. Returns ``current_ratings``, where ``applied`` is false if the player is unknown or
    their stored history has a later month.
    """
    db = Database.for_output(spark, output_dir, data_dir)

    def merge(latest_df: DataFrame) -> None:
        players_df, rankings_df = db.tables("players", "rankings")
        id_filter = build_id_filter(latest_df.select("player_id"))
        months_df = get_latest_months(id_filter(rankings_df))
        flagged_df = flag_matches(
            latest_df, id_filter(players_df.select("player_id")), "known"
        )
        can_apply = col("known") & ~col("superseded")
        ratings_df = materialize(
            flag_superseded(flagged_df, months_df).withColumn("applied", can_apply)
        )
        updates_df = ratings_df.filter("applied").select("player_id", "rating")
        apply_ratings = partial(set_ratings, ratings=updates_df)
        run_concurrently(
            spark,
            partial(
                db.update, "players", updates_df.select("player_id"), apply_ratings
            ),
            partial(db.upsert, "current_ratings", ratings_df, ["player_id"]),
        )

    feed = dated_arrivals(
        read_feed(spark, data_dir, "rankings_import", files_per_batch)
    )
    run_stream(
        get_latest_incoming_ratings(feed),
        db,
        "current_rating",
        merge,
        "update",
        every=every,
    )
    return db.table("current_ratings")


def stream_archive_on_game(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Archive the month's ratings once, as soon as a game arrives.

    Games come from new files in an unversioned ``games.parquet`` or from commits that load or
    append games. Commits track those files, so rewrites from deletions or repairs do not trigger
    archiving and no game ids need to be kept in state. Only one game per batch is read.
    Returns the month's history, with ``is_new`` and a rank set on the rows this job added.

    With ``every``, the clock advances from ``as_of``, so each month is archived on its first game.
    """
    source = Database(spark, data_dir)
    db = Database.for_output(spark, output_dir, data_dir)
    now = _clock_from(as_of) if every else lambda: as_of

    def process_available() -> None:
        archived_months = set()

        def archive(_batch_df: DataFrame) -> None:
            batch_time = now()
            if (batch_time.year, batch_time.month) not in archived_months:
                db.append(
                    "archived_on_game", Federation(db, batch_time).archive_month()
                )
                archived_months.add((batch_time.year, batch_time.month))

        source.catch_up()
        games_df = stream_new_games(source, files_per_batch).select("game_id")
        run_stream(
            games_df, db, "archive_on_game", archive, prepare=lambda df: df.limit(1)
        )

    watch_paths(
        get_watch_paths(source, "games"),
        db,
        "archive_on_game",
        process_available,
        every,
    )
    is_current = is_month_of(now())
    month_df, added_df = (
        df.filter(is_current) for df in db.tables("rankings", "archived_on_game")
    )
    return flag_matches(month_df, added_df.select("player_id"), "is_new").select(
        "player_id", "rating", when(col("is_new"), col("rank")).alias("rank"), "is_new"
    )


def _clock_from(start: datetime) -> Callable[[], datetime]:
    """Return a clock function that begins at ``start`` and advances in real time."""
    started_at = time.monotonic()
    return lambda: start + timedelta(seconds=time.monotonic() - started_at)
