"""Apply vectorised functions to a text column in chunks of a few megabytes.

Spark sizes its Arrow batches for data transfer, but vectorised code needs many times the memory of
its input, so each batch is processed in smaller chunks. A text larger than the chunk size is passed
whole in its own chunk; ``words`` can read it incrementally.

Spark reuses Python workers, so each task releases its memory to the operating system when done.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rookledger.llm.arrays import slice_by_size

CHUNK_BYTES = 2 * 2**20

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64

# Maps the input columns, as Arrow arrays with the text first, to the output columns.
BatchFunction = Callable[..., Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    output_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``output_ddl`` columns, computed from ``inputs``, replacing any of the same name.

    ``make_batch_fn`` is called once per task. The other columns never leave the JVM.
    """
    spark_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        columns = (batch.flatten() for batch in batches)
        for chunk in _release_memory_after(
            _map_in_chunks(columns, make_batch_fn, arrow_schema, chunk_bytes)
        ):
            yield chunk.to_struct_array()

    # A generator blocks predicate pushdown, so downstream filters do not re-evaluate the UDF.
    output_columns = inline(array(compute_columns(struct(*_alias_inputs(inputs)))))
    passthrough_columns = df.drop(*spark_schema.names).columns
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in passthrough_columns),
        output_columns,
    )


def flat_map(
    df: DataFrame,
    inputs: Sequence[Column],
    output_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``with_computed_columns``, but emit any number of rows with only the output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch.columns for batch in batches)
        return _release_memory_after(
            _map_in_chunks(columns, make_batch_fn, arrow_schema, chunk_bytes)
        )

    return df.select(*_alias_inputs(inputs)).mapInArrow(map_batches, output_ddl)


def _alias_inputs(inputs: Sequence[Column]) -> list[Column]:
    return [column.alias(f"input_{n}") for n, column in enumerate(inputs)]


def _map_in_chunks(
    batches: Iterator[Sequence[pa.Array]],
    make_batch_fn: Callable[[], BatchFunction],
    schema: pa.Schema,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    batch_fn = None
    for columns in batches:
        batch_fn = batch_fn or make_batch_fn()
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(columns[0].type)
            else pc.binary_length
        )
        sizes = length_fn(columns[0]).fill_null(0).to_numpy() + _ROW_BYTES
        for chunk in slice_by_size(sizes, chunk_bytes):
            results = batch_fn(*(column[chunk] for column in columns))
            arrays = [
                pa.array(x, field.type)
                for x, field in zip(results, schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=schema)


def _release_memory_after(
    results: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    try:
        yield from results
    finally:
        gc.collect()
        pa.default_memory_pool().release_unused()
        # The glibc allocator retains freed memory unless it is explicitly trimmed.
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)
