"""SimHash near-duplicate detection: transitively group texts by fingerprint Hamming distance.

Fingerprints are deduplicated first, so any number of exact copies becomes one node. The 64 bits are
split into more blocks than the maximum distance, so nearby fingerprints match on some combination
of blocks (Manku, Jain and Das Sarma, 2007). Matching fingerprints form a cell indexed by a BK-tree,
and cells are hash-partitioned into shards of bounded size. An oversized shard is split into parts
that probe each other's trees. Each search returns a spanning forest of its matches rather than all
pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rookledger.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from rookledger.llm.bk_trees import BKForest, build_forest, search_forest
from rookledger.llm.texts import sanitize_text, with_computed_columns
from rookledger.llm.words import ALL_BUT_WHITE_SPACE, BATCH_BYTES, iter_word_batches
from rookledger.llm.xxh64 import xxh64
from rookledger.operators.components import connected_components, merge_components
from rookledger.operators.keyed import first_per_key, skew_join
from rookledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 2_048

# Broadcast all trees if they total at most this many nodes (24 bytes each). Above this threshold,
# each tree is shuffled only to the tasks that probe it.
MAX_BROADCAST_NODES = 250_000

_SEED = 42
# More blocks give smaller but more numerous cells. Blocks are added while cells would exceed this.
_CELL_SIZE = 256
_MAX_CELLS_PER_FINGERPRINT = 128

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_FOREST_SCHEMA = "cells array<bigint>, fingerprints array<bigint>, edges array<bigint>"


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text with too few words is treated as one shingle, and a null text or one without words gets
    fingerprint zero. Long texts are read in overlapping, word-aligned chunks whose bit counts are
    summed.
    """
    batch_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, [sanitize_text()], "fingerprint bigint", lambda: batch_fn, BATCH_BYTES
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component. Rows with a null id still
    connect other rows, and a component with only such rows has a null id. Texts without words are
    grouped by their shared zero fingerprint. Other columns are ignored.
    """
    fingerprints_df = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    component_mins = _min_per_component(fingerprints_df, "doc_id", max_distance)
    return skew_join(
        fingerprints_df, component_mins, ["fingerprint"]
    ).withColumnRenamed("lowest", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each component, unchanged.

    Ties between different texts with the same id are broken by text hash. Only one copy of a
    duplicate row is kept.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("identity")
    fingerprints_df = materialize(
        with_fingerprints(docs, shingle_words).select(row_key, "fingerprint")
    )
    component_mins = _min_per_component(fingerprints_df, "identity", max_distance)
    keys_to_keep = component_mins.select(col("lowest").alias("identity")).distinct()
    # Match the materialized key's exact type so deduplication and the join share one text shuffle.
    join_key = row_key.cast(keys_to_keep.schema["identity"].dataType).alias("identity")
    packed_df = docs.select(join_key, struct("*").alias("row"))
    deduplicated_df = first_per_key(packed_df, ["identity"], ["identity"])
    # A semi join would be pushed below the deduplication and send all copies of a row to one task.
    return deduplicated_df.join(keys_to_keep, "identity").select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    """
    n_fingerprints = fingerprints.count()
    masks = build_blocking_masks(n_fingerprints, max_distance)
    n_nodes = n_fingerprints * len(masks)
    fingerprint = col("fingerprint")
    cells = [
        xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in map(_as_bigint, masks)
    ]
    entries = fingerprints.select(fingerprint, explode(array(*cells)).alias("cell"))
    # Shards are a quarter full on average, so only those with a skewed cell need to be split.
    entries = entries.withColumn(
        "shard", pmod("cell", lit(1 + 4 * n_nodes // shard_size))
    )

    oversized_shards = (
        entries.groupBy("shard").count().filter(col("count") > shard_size)
    )
    n_parts = coalesce(ceil(col("count") / shard_size), lit(1))
    entries = skew_join(
        entries, materialize(oversized_shards), ["shard"], "left"
    ).select(*entries.columns, pmod(xxhash64(fingerprint), n_parts).alias("part"))
    schema = f"shard bigint, part bigint, {_FOREST_SCHEMA}"
    trees = materialize(
        entries.groupBy("shard", "part").applyInArrow(_build_forest_row, schema)
    )

    probes = trees.selectExpr(
        "shard",
        "explode(sequence(0, part)) AS part",
        "cells AS probe_cells",
        "fingerprints AS probes",
    )
    hinted_trees = (
        broadcast(trees) if n_nodes <= max_broadcast_nodes else trees.hint("merge")
    )
    joined_df = probes.join(hinted_trees, ["shard", "part"])
    return joined_df.mapInArrow(
        lambda batches: _find_spanning_edges(batches, max_distance), "a long, b long"
    )


def build_blocking_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match on at least one."""
    blocks_per_mask = 1
    while (
        n_fingerprints
        > _CELL_SIZE * 2 ** (64 * blocks_per_mask // (blocks_per_mask + max_distance))
        and math.comb(blocks_per_mask + 1 + max_distance, max_distance)
        <= _MAX_CELLS_PER_FINGERPRINT
    ):
        blocks_per_mask += 1
    n_blocks = blocks_per_mask + max_distance
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return sorted({sum(subset) for subset in combinations(blocks, blocks_per_mask)})


def _min_per_component(
    df: DataFrame, value_column: str, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum value as ``lowest``."""
    fingerprint_mins = materialize(
        df.groupBy("fingerprint").agg(F.min(value_column).alias("own"))
    )
    members = connected_components(find_hamming_edges(fingerprint_mins, max_distance))
    members = materialize(
        fingerprint_mins.join(
            members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    connected_df = members.filter("root IS NOT NULL")
    isolated_df = members.filter("root IS NULL")
    component_mins = connected_df.groupBy("root").agg(F.min("own").alias("lowest"))
    resolved_df = skew_join(connected_df, component_mins, ["root"]).select(
        "fingerprint", "lowest"
    )
    return resolved_df.unionByName(
        isolated_df.selectExpr("fingerprint", "own AS lowest")
    )


def _as_bigint(bits: int) -> Column:
    return lit(int.from_bytes(bits.to_bytes(8), signed=True)).cast("bigint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    bit_counts = np.zeros((len(texts), 8, 8))
    n_shingles = np.zeros(len(texts), np.int64)
    for words in iter_word_batches(texts, ALL_BUT_WHITE_SPACE, shingle_words - 1):
        counts, starts, ends = words.runs(shingle_words)
        hashes = xxh64(words.data, starts, ends, _SEED)
        bin_offsets = 256 * offsets_to_row_indices(sizes_to_offsets(counts))
        n_shingles += counts
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    fingerprints = np.packbits(2 * bit_counts > n_shingles[:, None, None]).view(
        np.uint64
    )

    # A text shorter than one shingle has all of its words in the last batch.
    short_rows = np.flatnonzero((n_shingles == 0) & (np.diff(words.bounds) > 0))
    offsets = words.starts[words.bounds]
    fingerprints[short_rows] = xxh64(
        words.data, offsets[short_rows], offsets[short_rows + 1] - 1, _SEED
    )
    return [fingerprints.view(np.int64)]


def _build_forest_row(entries: pa.Table) -> pa.Table:
    """Build the BK-trees for a shard, or one part of a shard, and return them as a single row."""
    forest = build_forest(entries["cell"].to_numpy(), entries["fingerprint"].to_numpy())
    arrays = {
        name: to_list_array(nodes, [0, len(nodes)])
        for name, nodes in forest._asdict().items()
    }
    return pa.table(
        {"shard": entries["shard"][:1], "part": entries["part"][:1], **arrays}
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe each row's trees and emit edges from matched fingerprints to their component root."""
    for batch in batches:
        for row in zip(
            *(batch[name] for name in ("probe_cells", "probes", *BKForest._fields))
        ):
            cells, probes, *arrays = (value.values.to_numpy() for value in row)
            forest = BKForest(*arrays)
            fingerprints, inverse = np.unique(
                np.r_[probes, forest.fingerprints], return_inverse=True
            )
            root = np.arange(len(fingerprints))
            for probe, node in search_forest(forest, cells, probes, radius):
                root = merge_components(
                    root, inverse[probe], inverse[len(probes) + node]
                )
            is_non_root = fingerprints != fingerprints[root]
            yield pa.record_batch(
                {"a": fingerprints[is_non_root], "b": fingerprints[root[is_non_root]]}
            )
