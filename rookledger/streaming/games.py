"""Streaming jobs that process incoming games and game files."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, struct

from rookledger.operators.games import get_result_codes, collect_recent_results
from rookledger.operators.keyed import build_id_filter
from rookledger.operators.loading import get_first_game_records
from rookledger.session import run_concurrently
from rookledger.sources.database import Database
from rookledger.sources.deliveries import file_key, number_lines, with_file_metadata
from rookledger.sources.filesystem import Folder, without_globbing
from rookledger.sources.scratch import materialize
from rookledger.streaming.runner import (
    FILES_PER_BATCH,
    get_watch_paths,
    build_stream_reader,
    stream_table,
    watch_paths,
    read_feed,
    run_stream,
    fingerprint_paths,
)


def stream_load_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Merge incoming game files into the games table, keeping the first record for each game.

    ``game_origins`` tracks each loaded game's source file and line, so late-arriving files are
    still deduplicated in file order. Games from other sources are never replaced. Raw files under
    ``games/`` are ordered by name, exactly as in ``load_games``.
    """
    delivery = Folder(spark, data_dir)
    db = Database.for_output(spark, output_dir)
    if not db.has("games"):
        db.clear("games")

    def merge(lines: DataFrame) -> None:
        deduped_df = materialize(
            get_first_game_records(lines).withColumnRenamed("file_no", "file_key")
        )
        if not db.table("games").isEmpty():
            deduped_df = materialize(_filter_new_or_earlier_records(deduped_df, db))
            db.delete("games", deduped_df.select("game_id"))
        run_concurrently(
            spark,
            partial(db.append, "games", deduped_df),
            partial(db.upsert, "game_origins", deduped_df, ["game_id"]),
        )

    def load_raw_files() -> None:
        reader = build_stream_reader(
            spark, [delivery.path, *delivery.names("games")], files_per_batch
        )
        text_df = reader.text(without_globbing(delivery.child("games")), lineSep="\n")
        run_stream(
            with_file_metadata(text_df),
            db,
            "load_games",
            lambda lines: merge(_with_filename_order(lines)),
            prepare=number_lines,
        )

    if delivery.has("csv_lines.parquet"):
        lines = read_feed(spark, data_dir, "csv_lines", files_per_batch).filter(
            "layout = 'games'"
        )
        sort_key = expr(f"lpad(file_no + {2**63}BD, 20, '0')")
        run_stream(
            lines.withColumn("file_no", sort_key), db, "load_games", merge, every=every
        )
    else:
        # The batch size depends on the filenames, so it is recomputed whenever files arrive.
        watch_paths([delivery.child("games")], db, "load_games", load_raw_files, every)
    return db.table("games").drop("round", "board", "pgn")


def stream_recent_form(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: float | None = None,
) -> DataFrame:
    """Maintain each player's last five results in ``live_form``. Games may arrive out of order.

    The table stores the five result records behind each form string, which is enough state to merge
    a new batch. Each task keeps only five games per player, even for very active accounts.

    Games are read from new files in the games table, including those added by commits. Deleting or
    replacing existing games invalidates the stored results and triggers a full rebuild.
    """
    source = Database(spark, data_dir)
    db = Database.for_output(spark, output_dir)

    def merge(games_df: DataFrame) -> None:
        results_df = get_result_codes(games_df).filter("player_id IS NOT NULL")
        batch_counts_df = results_df.groupBy("player_id").agg(count("*").alias("nb"))
        state_df = db.table("live_form").join(batch_counts_df, "player_id", "left_semi")
        counts = batch_counts_df.union(state_df.select("player_id", "nb")).groupBy(
            "player_id"
        )
        form_df = collect_recent_results(
            results_df.unionByName(state_df.select("player_id", inline("recent")))
        )
        merged_df = form_df.join(counts.agg(F.sum("nb").alias("nb")), "player_id")
        updates_df = materialize(
            merged_df.withColumn("last_game_id", col("recent")[0]["game_id"])
        )
        db.upsert("live_form", updates_df, ["player_id"])

    def process_available() -> None:
        source.catch_up()
        db.catch_up()
        name = _resolve_form_stream(source, db)
        feed = stream_table(source, "games", files_per_batch)
        run_stream(
            feed.select("game_id", "white_id", "black_id", "result"), db, name, merge
        )

    watch_paths(
        get_watch_paths(source, "games"), db, "recent_form", process_available, every
    )
    return db.table("live_form").drop("recent")


def _resolve_form_stream(source: Database, db: Database) -> str:
    """Return the name of the stream to run.

    After a non-append change to the games table, truncate ``live_form`` and return a new name.
    """
    generation = f"recent_form-{fingerprint_paths(source.paths_of('games')[:1])}"
    name = next(
        (name for name in db.stream_batches if name.startswith("recent_form")), None
    )
    if name and not name.startswith(generation):
        del db.stream_batches[name]
        db.clear("live_form")
        db.commit()
    return name if name in db.stream_batches else f"{generation}-{db.version}"


def _filter_new_or_earlier_records(df: DataFrame, db: Database) -> DataFrame:
    """Keep records for new games and records that precede an existing game's source record."""
    games_df, origins_df = map(
        build_id_filter(df.select("game_id")), db.tables("games", "game_origins")
    )
    existing_df = games_df.select("game_id", lit(True).alias("stored"))
    source_position = struct("file_key", "line_no")
    origins_df = origins_df.select("game_id", source_position.alias("origin"))
    joined_df = df.join(existing_df, "game_id", "left").join(
        origins_df, "game_id", "left"
    )
    is_new_or_earlier = col("stored").isNull() | (source_position < col("origin"))
    return joined_df.filter(is_new_or_earlier).drop("stored", "origin")


def _with_filename_order(lines: DataFrame) -> DataFrame:
    """Return a batch of raw lines with each filename's natural sort key as ``file_no``."""
    paths = [path for (path,) in lines.select("path").distinct().collect()]
    file_keys = {
        "path": paths,
        "file_no": [file_key(path.rpartition("/")[2]) for path in paths],
    }
    joined_df = lines.join(
        lines.sparkSession.createDataFrame(pa.table(file_keys)), "path"
    )
    return joined_df.select("file_no", "line_no", lit("games").alias("layout"), "line")
