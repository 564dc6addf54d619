"""Pack lists of small integers into one binary value per row, so the JVM only copies bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookledger.llm.arrays import to_binary_array, sizes_to_offsets, flatten_strings

_NUMBERS_PER_BATCH = 2**20


def smallest_dtype(limit: int) -> np.dtype:
    """Return the narrowest dtype that can hold integers in ``[0, limit)``."""
    return np.min_scalar_type(max(limit, 1) - 1).newbyteorder("<")


def pack_numbers(numbers: np.ndarray, counts: np.ndarray, limit: int) -> pa.BinaryArray:
    """Pack ``numbers`` into one binary value per row, with row lengths given by ``counts``."""
    numbers = numbers.astype(smallest_dtype(limit), copy=False)
    return to_binary_array(
        numbers.view(np.uint8), numbers.itemsize * sizes_to_offsets(counts)
    )


def unpack_numbers(rows: pa.Array, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into a flat array of numbers and its row offsets."""
    data, offsets = flatten_strings(rows)
    dtype = smallest_dtype(limit)
    return data.view(dtype), offsets // dtype.itemsize


def count_numbers(rows: DataFrame, column: str, limit: int) -> np.ndarray:
    """Count each number's occurrences across all rows. Each task emits at most ``limit`` counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(limit, np.int64)
        for batch in batches:
            numbers, _ = unpack_numbers(batch[0], limit)
            for start in range(0, len(numbers), _NUMBERS_PER_BATCH):
                counts += np.bincount(
                    numbers[start : start + _NUMBERS_PER_BATCH], minlength=limit
                )
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = rows.select(column).mapInArrow(
        count_partition, "number bigint, n bigint"
    )
    values, value_counts = (
        partial_counts.groupBy("number").agg(F.sum("n")).toArrow().columns
    )
    totals = np.zeros(limit, np.int64)
    totals[values.to_numpy()] = value_counts.to_numpy()
    return totals
