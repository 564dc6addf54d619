"""Exact deduplication that handles frequent texts before the shuffle to avoid skew.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. Each
group keeps the row with the most code points, breaking ties by smallest ``doc_id``, nulls last.
If rows still tie, as identical rows do, exactly one is kept.

Per-task Misra-Gries summaries are merged into at most ``max_counters`` digests, including every
digest found in more than ``1 / (max_counters + 1)`` of the rows. These groups are counted exactly
and their winners are broadcast, so their duplicates are never shuffled. The remaining groups are
small and are shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
)

from rookledger.llm.texts import sanitize_text
from rookledger.operators.keyed import first_per_key
from rookledger.sources.scratch import ScratchTable, materialize

MAX_COUNTERS = 4_096

_WHITE_SPACE = " \t\n\v\f\r"


def find_duplicate_groups(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the SHA-256 ``digest`` per row.

    The texts are read once, and only digests are stored or shuffled. Other columns are ignored.
    """
    entries = materialize(_build_digest_entries(docs))
    joined = entries.join(
        broadcast(_aggregate_frequent_groups(entries, max_counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent = joined.filter("winner IS NULL").select(
        *entries.columns,
        F.min("entry").over(digest_window).alias("winner"),
        count("*").over(digest_window).alias("group_size"),
    )
    return infrequent.unionByName(joined.filter("winner IS NOT NULL")).select(
        "entry.merit.doc_id",
        col("winner.merit.doc_id").alias("keep_id"),
        "group_size",
        (col("entry.row_no") == col("winner.row_no")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return one row per duplicate group, preserving all columns regardless of their names."""
    entries = ScratchTable(_build_digest_entries(docs))
    frequent_groups = _aggregate_frequent_groups(entries.rows, max_counters)
    entries.discard()
    keyed = docs.select(struct("*").alias("row"), _text_digest(), _dedup_sort_key())
    joined = keyed.join(broadcast(frequent_groups), "digest", "left")
    candidates = joined.filter("winner IS NULL OR winner.merit = merit").select(
        *keyed.columns
    )
    return first_per_key(candidates, ["digest"], ["merit"]).select("row.*")


def find_frequent_digests(df: DataFrame, max_counters: int) -> DataFrame:
    """Return at most ``max_counters`` heavy-hitter candidates from the ``digest`` column.

    Every digest in more than ``1 / (max_counters + 1)`` of the rows is included. Summing the
    summaries and keeping the largest counters preserves this guarantee (Agarwal et al., 2012).
    """
    summaries = df.select("digest").mapInArrow(
        lambda batches: _misra_gries(batches, max_counters), "digest binary, n bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.orderBy(desc("n"), "digest").limit(max_counters).select("digest")


def _aggregate_frequent_groups(entries: DataFrame, max_counters: int) -> DataFrame:
    """Compute the exact group size and winner for each candidate digest that has duplicates."""
    candidates = entries.join(
        broadcast(find_frequent_digests(entries, max_counters)), "digest", "left_semi"
    )
    groups = candidates.groupBy("digest").agg(
        F.min("entry").alias("winner"), count("*").alias("group_size")
    )
    return materialize(groups.filter("group_size > 1"))


def _build_digest_entries(docs: DataFrame) -> DataFrame:
    """Return each row's digest and sortable entry. Row numbers are stable only once materialized."""
    entry = struct(_dedup_sort_key(), monotonically_increasing_id().alias("row_no"))
    return docs.select(_text_digest(), entry.alias("entry"))


def _text_digest() -> Column:
    stripped = reduce(
        lambda text, char: replace(text, lit(char)), _WHITE_SPACE, sanitize_text()
    )
    return unhex(sha2(stripped, 256)).alias("digest")


def _dedup_sort_key() -> Column:
    """Build a sort key that orders the row to keep first."""
    negated_length = (-length(sanitize_text())).alias("shortness")
    return struct(negated_length, isnull("doc_id").alias("no_id"), "doc_id").alias(
        "merit"
    )


def _misra_gries(
    batches: Iterator[pa.RecordBatch], max_counters: int
) -> Iterator[pa.RecordBatch]:
    """Add each batch to the counters, then decrement all until at most ``max_counters`` remain."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "n": pa.array([], pa.int64())}
    )
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        merged = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        merged = merged.aggregate([("n", "sum")])
        counts = merged["n_sum"].to_numpy()
        if len(counts) > max_counters:
            counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
        summary = pa.table({"digest": merged["digest"], "n": counts}).filter(counts > 0)
    yield from summary.to_batches()
