"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Writing a DataFrame there cuts its lineage, survives the loss of any executor, and gives the
optimizer the table's true size to choose joins by.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rookledger.sources.filesystem import ManagedFolder, without_globbing

_current_scope: ContextVar["Scope | None"] = ContextVar("scope", default=None)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new scratch folder accessible to all executors."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = _get_local_temp_folder()
    return ManagedFolder(spark, scratch_root)


@cache
def _get_local_temp_folder() -> str:
    """Return a temporary folder for local mode that is deleted on process exit."""
    folder = tempfile.mkdtemp(prefix="rookledger-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


class ScratchTable:
    """A DataFrame materialized in the shared folder and read back with ``spark``."""

    def __init__(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        spark: SparkSession | None = None,
    ):
        spark = spark or rows.sparkSession
        self._folder = create_scratch_folder(spark)
        if scope := _current_scope.get():
            scope.tables.append(self)
        rows.write.parquet(self._folder.path, partitionBy=list(partition_by) or None)
        self.rows = spark.read.schema(rows.schema).parquet(
            without_globbing(self._folder.path)
        )

    def discard(self) -> None:
        """Delete the table's files. Call only when ``rows`` is no longer needed."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table so it can be reused without recomputation."""
    return ScratchTable(rows).rows


class Scope:
    """Tracks the scratch tables to delete when a ``cleaning_up`` block exits."""

    def __init__(self):
        self.tables: list[ScratchTable] = []
        self._outer = _current_scope.get()

    def keep(self, table: ScratchTable) -> ScratchTable:
        """Exclude a table from this scope's cleanup and move it to the enclosing scope, if any."""
        self.tables.remove(table)
        if self._outer:
            self._outer.tables.append(table)
        return table


@contextmanager
def cleaning_up() -> Iterator[Scope]:
    """Delete the scratch tables created inside the block on exit.

    DataFrames are lazy and may depend on these tables, so write or show them inside the block.
    """
    scope = Scope()
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope.tables:
            table.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    Otherwise the files remain until garbage collection, even once the result is materialized.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
