"""Exact top-k inner product search over quantised vectors, using bit-sliced indexes.

Each task indexes its input vectors in blocks of bounded size, and the indexes are materialized.
Queries are then broadcast in size-bounded batches. Each task searches its blocks for the whole
batch and keeps a running top k per query. As a result, every index is built once, vectors are never
shuffled, and duplicate vectors cause no skew.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, format_string, raise_error, size, when

from rookledger.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from rookledger.llm.bit_slices import SCORE_LIMIT, BitSlicedIndex, build_bit_slices
from rookledger.llm.turns import TopKBuffer, iter_query_batches, rank_top_k, shared
from rookledger.sources.scratch import materialize

SCALE = 256

# Approximate number of components per block: 8,192 vectors of 64 dimensions.
BLOCK_COMPONENTS = 2**19

# Size of one query batch, counting eight bytes per component.
QUERY_BATCH_BYTES = 16 * 2**20


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    block_components: int = BLOCK_COMPONENTS,
    lot_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to ``floor(scale * x)``, using as many bit slices as needed. Rows with a null id, a
    null vector, or a null or non-finite component are skipped. Raises an error if a quantised value
    overflows a double or a returned score overflows a bigint.

    A query never matches its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Duplicate rows in ``vectors`` match once per occurrence. Duplicate queries are
    deduplicated, and different queries with the same id are ranked separately.
    """
    return search_index(
        build_index(vectors, scale, block_components), queries, k, scale, lot_bytes
    )


def build_index(
    vectors: DataFrame, scale: int = SCALE, block_components: int = BLOCK_COMPONENTS
) -> DataFrame:
    """Build and materialize an index with one ``ids, width, slices`` row per block of vectors."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = pc.max(pc.list_value_length(batch["embedding"])).as_py() or 1
            step = max(1, block_components // width)
            for start in range(0, len(batch), step):
                ids, embeddings = batch[start : start + step].sort_by("vec_id").columns
                slices = build_bit_slices(_codes(embeddings, scale, width))
                row = {
                    "ids": ids.to_numpy().tobytes(),
                    "width": width,
                    "slices": slices.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])

    output_ddl = "ids binary, width bigint, slices binary"
    return materialize(
        _filter_valid_vectors(vectors).mapInArrow(build_blocks, output_ddl)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    lot_bytes: int = QUERY_BATCH_BYTES,
) -> DataFrame:
    """Like ``top_inner_products``, but search a prebuilt index reusable across query sets."""

    def search_batch(query_batch: DataFrame) -> DataFrame:
        with shared(index.sparkSession, query_batch.toArrow()) as broadcast_queries:
            candidates_df = index.mapInArrow(
                lambda batches: _search_blocks(
                    batches, broadcast_queries.value, k, scale
                ),
                "query_no bigint, query_id bigint, vec_id bigint, score bigint",
            )
            return materialize(rank_top_k(candidates_df, "vec_id", k))

    query_batches = iter_query_batches(
        _filter_valid_vectors(queries).distinct(), 8 * size("embedding"), lot_bytes
    )
    matches_df = reduce(DataFrame.union, map(search_batch, query_batches))
    score = col("score")
    overflow_error = raise_error(
        format_string("a score of query %d exceeds a bigint", "query_id")
    )
    checked_score = when(F.abs(score) < SCORE_LIMIT, score).otherwise(overflow_error)
    return matches_df.select("query_id", "rank", "vec_id", checked_score.alias("score"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    # Null, NaN and infinity all fail the comparison.
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("bigint"), embedding.alias("embedding"))


def _search_blocks(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int, scale: int
) -> Iterator[pa.RecordBatch]:
    top_k = TopKBuffer(len(queries), k)
    query_ids = queries["vec_id"].to_numpy()
    embeddings = queries["embedding"].combine_chunks()
    for batch in batches:
        for row in zip(*batch.columns):
            ids, width, slices = (value.as_py() for value in row)
            ids = np.frombuffer(ids, np.int64)
            slices = np.frombuffer(slices, np.uint64).reshape(
                -1, width, math.ceil(len(ids) / 64)
            )
            index = BitSlicedIndex(ids, slices)
            step = max(1, BLOCK_COMPONENTS // width)
            for start in range(0, len(queries), step):
                chunk = slice(start, start + step)
                query_idx, *matches = index.top(
                    query_ids[chunk], _codes(embeddings[chunk], scale, width), k
                )
                top_k.offer(start + query_idx, *matches)
    query_idx, vec_id, score = top_k.rows
    query_columns = {
        "query_no": queries["query_no"].to_numpy()[query_idx],
        "query_id": query_ids[query_idx],
    }
    yield pa.record_batch({**query_columns, "vec_id": vec_id, "score": score})


def _codes(vectors: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """Quantise each vector's first ``width`` components to codes, stored exactly as doubles."""
    values, offsets = flatten_lists(vectors)
    sizes = np.minimum(np.diff(offsets), width)
    codes = np.zeros((len(sizes), width))
    indices = offsets_to_row_indices(sizes_to_offsets(sizes)), concat_ranges(
        np.zeros_like(sizes), sizes
    )
    codes[indices] = np.floor(scale * values[concat_ranges(offsets[:-1], sizes)])
    if not np.isfinite(codes).all():
        raise OverflowError(f"{scale} times a component exceeds a double")
    return codes
