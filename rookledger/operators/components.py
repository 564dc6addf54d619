"""Distributed connected components for graphs too large for a single task.

Uses randomized contraction (Bögeholz, Brand and Todor, 2020). In each iteration, tasks find local
components in bounded chunks of edges, each node is mapped to its candidate root with the lowest
hash, and only edges between different roots are kept. The number of iterations is logarithmic in
the component size regardless of graph diameter, and a high-degree node is reduced to one row per
chunk.
"""

import math
import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rookledger.operators.keyed import skew_join
from rookledger.sources.scratch import ScratchTable, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow batches a task holds in memory at once: two million edges with Spark's defaults.
BATCHES_PER_CHUNK = 200
_EDGES_PER_BATCH = 10_000


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` in the bigint edges ``(a, b)`` with the ``root`` of its component."""
    mappings = _contract_graph(edges, batches_per_chunk)
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_roots = components.selectExpr("node AS root", "root AS final_root")
        components = skew_join(mapping, final_roots, ["root"], "left").selectExpr(
            "node", "coalesce(final_root, root) AS root"
        )
    return components


def merge_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``root`` along new edges, labeling each with its lowest index."""
    root = root.copy()
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _contract_graph(edges: DataFrame, batches_per_chunk: int) -> list[DataFrame]:
    """Contract the graph and return the ``node`` to ``root`` mapping of each iteration."""
    mappings = []
    for seed in count():
        hashed_edges = edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)"
        )
        local_roots = ScratchTable(
            hashed_edges.mapInArrow(
                lambda batches: _find_local_roots(batches, batches_per_chunk),
                "node bigint, root bigint",
            )
        )
        min_hash_root = expr(f"min_by(root, xxhash64({seed}, root))").alias("root")
        has_conflict = (F.min("root") != F.max("root")).alias("disputed")
        mapping = materialize(
            local_roots.rows.groupBy("node").agg(min_hash_root, has_conflict)
        )
        mappings.append(mapping.drop("disputed"))
        n_edges = 0
        if not mapping.filter("disputed").isEmpty():
            edges = materialize(_relabel_edges(local_roots.rows, mapping))
            n_edges = edges.count()
        local_roots.discard()
        if not n_edges:
            return mappings
        # Coalesce, because larger partitions let each task merge more components locally.
        edges = edges.coalesce(
            math.ceil(n_edges / (batches_per_chunk * _EDGES_PER_BATCH))
        )


def _relabel_edges(local_roots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both ends of each ``(node, root)`` edge to new roots; drop self-loops and duplicates."""
    edges = skew_join(local_roots, mapping.selectExpr("node", "root AS a"), ["node"])
    edges = skew_join(edges, mapping.selectExpr("node AS root", "root AS b"), ["root"])
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-hash node in its local component."""
    while chunk := list(islice(batches, chunk_size)):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        # xxhash64 is a bijection on 64-bit ids, so deduplicating by hash is collision-free.
        _, first_idx, endpoints = np.unique(
            np.r_[hash_a, hash_b], return_index=True, return_inverse=True
        )
        ids = np.r_[a, b][first_idx]
        root = merge_components(np.arange(len(ids)), *np.split(endpoints, 2))
        yield pa.record_batch({"node": ids, "root": ids[root]})
