"""Search a large table for any number of queries by broadcasting them in size-bounded batches.

The table itself is never shuffled. Each task keeps the top rows for each query in the batch, and
only those candidates are shuffled.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from rookledger.operators.ranking import count_preceding
from rookledger.sources.scratch import ScratchTable, materialize

# Per-row overhead added to the query size, so that a batch of empty queries is also bounded.
_ROW_BYTES = 64


def iter_query_batches(
    queries: DataFrame, size: Column, batch_bytes: int
) -> Iterator[DataFrame]:
    """Add ``query_no`` and yield the queries in batches of at most ``batch_bytes`` plus one query.

    Always yields at least one batch, which may be empty.
    """
    sized_df = materialize(
        queries.withColumns(
            {
                "query_no": monotonically_increasing_id(),
                "part": spark_partition_id(),
                "bytes": size.cast("bigint") + _ROW_BYTES,
            }
        )
    )
    columns = [*queries.columns, "query_no"]
    if (sized_df.agg(F.sum("bytes")).head()[0] or 0) <= batch_bytes:
        yield sized_df.select(*columns)
        return
    partition_sizes = sized_df.groupBy("part").agg(F.sum("bytes").alias("bytes"))
    partition_offsets = partition_sizes.select(
        "part", count_preceding("bytes", [], ["part"]).alias("earlier")
    )
    byte_offset = col("earlier") + count_preceding("bytes", ["part"], ["query_no"])
    batched_df = sized_df.join(partition_offsets, "part").select(
        *columns, floor(byte_offset / batch_bytes).alias("lot")
    )
    staged_df = ScratchTable(batched_df, partition_by=["lot"]).rows
    for (batch_id,) in staged_df.select("lot").distinct().collect():
        yield staged_df.filter(col("lot") == batch_id).drop("lot")


@contextmanager
def shared(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit. Materialize dependent results inside the block."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def rank_top_k(candidates_df: DataFrame, id_column: str, k: int) -> DataFrame:
    """Merge all tasks' ``TopKBuffer`` rows into the top ``k`` per ``query_no``, adding ``rank``."""
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), id_column)
    )
    return candidates_df.withColumn("rank", rank).filter(col("rank") <= k)


class TopKBuffer:
    """Running top ``k`` rows per query in one task, by descending score and then ascending id.

    ``rows`` holds the query indices, ids and scores. ``floor`` holds each query's score threshold:
    anything below it can no longer enter the top ``k``.
    """

    def __init__(self, n_queries: int, k: int):
        self._k = k
        self.rows = np.zeros((3, 0), np.int64)
        self.floor = np.full(n_queries, np.iinfo(np.int64).min)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate rows into the buffer, keeping the top ``k`` per query."""
        rows = np.c_[self.rows, np.stack([query_idx, ids, scores])]
        rows = rows[:, np.lexsort([rows[1], ~rows[2], rows[0]])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, kth_rows = rows[:, rank < self._k], rows[:, rank == self._k - 1]
        self.floor[kth_rows[0]] = kth_rows[2]
