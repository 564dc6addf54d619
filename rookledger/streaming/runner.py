"""Read feeds as streams and commit each micro-batch exactly once."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rookledger.operators.keyed import Transform
from rookledger.schemas import TABLE_SCHEMAS
from rookledger.sources import scratch
from rookledger.sources.database import Database
from rookledger.sources.filesystem import Folder, paths_to_glob, without_globbing

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000

# Each batch writes a few small files, which are compacted after this many batches.
BATCHES_PER_MERGE = 50

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

# Per-player state outgrows executor memory, so store it on local disk with RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream ``<name>.parquet``, which may be a single file or a folder that receives new files."""
    folder = Folder(spark, data_dir)
    if not folder.has(f"{name}.parquet"):
        raise FileNotFoundError(f"no feed {name}.parquet in {folder.path}")
    return _read_paths(spark, name, [folder.child(f"{name}.parquet")], files_per_batch)


def stream_table(db: Database, name: str, files_per_batch: int) -> DataFrame:
    """Stream a table's committed files. Rows in rewritten files are emitted again."""
    paths = db.paths_of(name) or [db.folder.child(f"tables/{name}/none")]
    return _read_paths(db.spark, name, paths, files_per_batch)


def stream_new_games(db: Database, files_per_batch: int) -> DataFrame:
    """Stream games as originally ingested. Rows in rewritten files are not emitted again."""
    paths = db.game_arrivals() or [db.folder.child("tables/games/none")]
    return _read_paths(db.spark, "games", paths, files_per_batch)


def build_stream_reader(
    spark: SparkSession, paths: Sequence[str], files: int
) -> DataStreamReader:
    """Build a stream reader for ``paths``, with ``files`` as the per-batch file limit.

    Spark rereads the whole batch for each path that contains glob metacharacters, such as
    ``copy[1].csv``. If any such path is present, batches are limited to one file.
    """
    is_glob_free = all(path == without_globbing(path) for path in paths)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", files if is_glob_free else 1)


def fingerprint_paths(paths: Sequence[str]) -> str:
    """Return a short, order-independent hash of the paths."""
    return hashlib.sha256(repr(sorted(paths)).encode()).hexdigest()[:16]


def run_stream(
    stream_df: DataFrame,
    db: Database,
    name: str,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
    prepare: Transform = lambda df: df,
    every: float | None = None,
) -> None:
    """Call ``process_batch`` on each non-empty micro-batch and commit its database changes.

    The checkpoint is stored in the database folder. The batch id is committed with the changes, so
    a batch replayed after a restart is detected and skipped. ``prepare`` runs on each batch first,
    while its rows are still in file order.

    With ``every``, the stream runs until stopped. Other jobs may commit between batches.
    """
    trigger = _get_trigger_options(every)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.cleaning_up():
            # Materialize once and read with the caller's session: the streaming session has
            # adaptive query execution disabled and would recompute the batch on every use.
            prepared_df = scratch.ScratchTable(prepare(batch_df), spark=db.spark).rows
            db.catch_up()
            if batch_id > db.stream_batches.get(name, -1) and not prepared_df.isEmpty():
                process_batch(prepared_df)
                if (batch_id + 1) % BATCHES_PER_MERGE == 0:
                    db.merge_small_files()
                db.stream_batches[name] = batch_id
                db.commit()

    checkpoint = f"streams/{name}"
    if name in db.stream_batches and not db.folder.has(checkpoint):
        raise FileNotFoundError(
            f"the saved progress {db.folder.child(checkpoint)} is missing"
        )
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = writer.option("checkpointLocation", db.folder.child(checkpoint))
    with _use_default_settings(db.spark, _ROCKSDB_STATE_SETTINGS):
        query = writer.trigger(**trigger).queryName(db.folder.child(checkpoint)).start()
    _await_and_stop(query)


def watch_paths(
    paths: Sequence[str],
    db: Database,
    name: str,
    callback: Callable[[], None],
    every: float | None,
) -> None:
    """Call ``callback`` once and, if ``every`` is set, again whenever files appear in ``paths``.

    A stream's paths are fixed at startup, but each commit gives a table new paths. The long-running
    watcher therefore only lists files, and ``callback`` resumes the stream that reads them. An idle
    folder costs one listing per trigger. To stop, stop the query whose name ends in ``/watch``.
    """
    trigger = _get_trigger_options(every)
    callback()
    if every is None:
        return
    # Use a fresh checkpoint so the first batch covers any files that arrived in the meantime.
    checkpoint = scratch.create_scratch_folder(db.spark)
    watch_df = db.spark.readStream.option("maxFileAge", _MAX_FILE_AGE).text(
        paths_to_glob(paths)
    )
    writer = watch_df.writeStream.foreachBatch(lambda _batch_df, _batch_id: callback())
    writer = writer.option("checkpointLocation", checkpoint.path).trigger(**trigger)
    try:
        _await_and_stop(
            writer.queryName(db.folder.child(f"streams/{name}/watch")).start()
        )
    finally:
        checkpoint.remove()


def get_watch_paths(db: Database, name: str) -> list[str]:
    """Return the paths to watch for changes: the manifest folder and the unversioned table."""
    return [db.folder.child("versions"), db.folder.child(f"{name}.parquet")]


def _get_trigger_options(every: float | None) -> dict[str, str | bool]:
    if every is None:
        return {"availableNow": True}
    if every <= 0:
        raise ValueError("every must be a positive number of seconds")
    return {"processingTime": f"{every:f} seconds"}


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_paths(
    spark: SparkSession, table: str, paths: Sequence[str], files: int
) -> DataFrame:
    reader = build_stream_reader(spark, paths, files).schema(TABLE_SCHEMAS[table])
    # The file source treats a literal path as a folder, but a glob can also match a single file.
    return reader.parquet(paths_to_glob(paths))


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
