"""Row-level diff of two large table snapshots, shuffled as compressed Arrow blocks.

Rows that share a key, such as one player's monthly history, compress well together, so packed
blocks are much smaller than a row-by-row shuffle. Hashes are used only to assign buckets: each
bucket is then unpacked and its rows are compared on all columns.
"""

import math
import sys
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, when

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Types with the same equality semantics in Arrow and Spark.
PACKABLE_TYPES = {"bigint", "int", "double", "string", "boolean", "date"}

ROWS_PER_BUCKET = 1_500_000

# A task packs this many Arrow batches at a time: two million rows with Spark's defaults.
_BATCHES_PER_CHUNK = 200


def diff_by_bucket(
    snapshots: DataFrame,
    key: str,
    expected_rows: int,
    hot_keys: Collection = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Aggregate two snapshots, distinguished by ``_new``, into ``_before`` and ``_after`` counts.

    Each bucket yields three summary rows, with ``_fate`` set to kept, added or removed and null
    data columns. A bucket larger than twice ``rows_per_bucket`` instead yields partial per-row
    counts with a null ``_fate``, for the caller to aggregate. Rows are bucketed by ``key``, except
    for ``hot_keys``, whose rows are bucketed by a hash of all data columns.
    """
    # Arrow compares doubles bitwise, so normalize negative zero and NaN.
    double_cols = [name for name, dtype in snapshots.dtypes if dtype == "double"]
    df = snapshots.withColumns(
        {c: nanvl(col(c) + 0.0, lit(math.nan)) for c in double_cols}
    )
    row_hash = F.hash(*df.drop("_new").columns)
    bucket_hash = when(col(key).isin(*hot_keys), row_hash).otherwise(F.hash(key))
    packed = df.withColumn("_hash", bucket_hash).mapInArrow(
        partial(_pack_batches, buckets=expected_rows // rows_per_bucket + 1),
        "bucket bigint, size bigint, data binary",
    )
    output_template = df.drop("_new").selectExpr(
        "*", "string(NULL) AS _fate", "0L AS _before", "0L AS _after"
    )
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_diff_buckets, limit=2 * rows_per_bucket),
            output_template.schema.toNullable(),
        )
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(chunk)
        hashes = table["_hash"].to_numpy().astype(np.int64) + 2**31
        order = np.argsort(hashes, kind="stable")
        table = table.drop_columns("_hash").take(order)
        bounds = np.searchsorted(hashes[order] * buckets >> 32, np.arange(buckets + 1))
        bucket_ids = np.flatnonzero(np.diff(bounds))
        sizes, data = zip(
            *(_serialize_table(table[bounds[i] : bounds[i + 1]]) for i in bucket_ids)
        )
        yield pa.RecordBatch.from_pydict(
            {"bucket": bucket_ids, "size": sizes, "data": data}
        )


def _serialize_table(table: pa.Table) -> tuple[int, bytes]:
    columns = [
        c if pa.types.is_primitive(c.type) else c.dictionary_encode()
        for c in table.columns
    ]
    encoded = pa.table(columns, table.column_names)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, encoded.schema) as writer:
        writer.write_table(encoded)
    uncompressed = sink.getvalue()
    return uncompressed.size, pa.compress(uncompressed, "zstd", asbytes=True)


def _deserialize_table(parcel: dict) -> pa.Table:
    table = pa.ipc.open_stream(
        pa.decompress(parcel["data"], parcel["size"], "zstd")
    ).read_all()
    columns = [
        c if pa.types.is_primitive(c.type) else c.cast(c.type.value_type) for c in table
    ]
    return pa.table(columns, table.column_names)


def _diff_buckets(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    blocks = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
        buffered, row_count = [], 0
        for table in map(_deserialize_table, bucket_blocks):
            buffered.append(table)
            row_count += len(table)
            while row_count > limit and buffered:
                yield from _count_occurrences(buffered.pop()).to_batches()
        if buffered:
            yield _summarize_changes(_count_occurrences(pa.concat_tables(buffered)))


def _count_occurrences(table: pa.Table) -> pa.Table:
    """Count the occurrences of each distinct row in each snapshot."""
    data_cols = table.drop_columns("_new").column_names
    groups = table.group_by(data_cols, use_threads=False)
    counts = groups.aggregate([("_new", "sum"), ([], "count_all")])
    after = counts["_new_sum"].to_numpy().astype(np.int64)
    diff_arrays = (
        pa.nulls(len(after), pa.string()),
        counts["count_all"].to_numpy() - after,
        after,
    )
    return pa.table(
        [*counts.select(data_cols), *diff_arrays],
        [*data_cols, "_fate", "_before", "_after"],
    )


def _summarize_changes(counts: pa.Table) -> pa.RecordBatch:
    before = counts["_before"].to_numpy()
    after = counts["_after"].to_numpy()
    unchanged = np.minimum(before, after).sum()
    summary = [
        {"_fate": "kept", "_before": unchanged, "_after": unchanged},
        {"_fate": "added", "_before": 0, "_after": after.sum() - unchanged},
        {"_fate": "removed", "_before": before.sum() - unchanged, "_after": 0},
    ]
    return pa.RecordBatch.from_pylist(summary, counts.schema)
