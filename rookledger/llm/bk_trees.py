"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each child is keyed by its Hamming distance to its parent. By the triangle inequality, for a query
at distance ``d`` from a node, all matches are in subtrees keyed ``d - radius`` to ``d + radius``.
A forest has one tree per cell, and a query searches only the tree for its own cell.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rookledger.llm.arrays import concat_ranges

_MAX_DISTANCE = 64
_EDGES_PER_NODE = _MAX_DISTANCE + 1

# Maximum number of (query, node) pairs compared per batch.
_BATCH_SIZE = 2**16


class BKForest(NamedTuple):
    """BK-tree nodes in level order, with roots sorted by cell and all other nodes by edge.

    A node's ``edge`` is ``65 * parent + distance``, or -1 for a root.
    """

    cells: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray


def build_forest(cells: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build all trees level by level. The first fingerprint mapped to a slot becomes its node."""
    pending = np.arange(len(cells))
    target_slots = cells
    nodes = [pending[:0]]
    edges = [pending[:0]]
    num_nodes = 0
    while len(pending):
        slots, first_idx, slot_idx = np.unique(
            target_slots, return_index=True, return_inverse=True
        )
        nodes.append(pending[first_idx])
        edges.append(slots if num_nodes else np.full(len(slots), -1))
        pending = np.delete(pending, first_idx)
        slot_idx = np.delete(slot_idx, first_idx)
        distances = _hamming_distance(
            fingerprints[pending], fingerprints[nodes[-1][slot_idx]]
        )
        target_slots = _EDGES_PER_NODE * (num_nodes + slot_idx) + distances
        num_nodes += len(slots)
    order = np.concatenate(nodes)
    return BKForest(cells[order], fingerprints[order], np.concatenate(edges))


def search_forest(
    forest: BKForest, cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all (query, node) pairs within ``radius``, in bounded batches."""
    roots = forest.cells[: np.searchsorted(forest.edges, 0)]
    queries = np.flatnonzero(np.isin(cells, roots))
    stack = [(queries, np.searchsorted(roots, cells[queries]))]
    while stack:
        queries, nodes = stack.pop()
        if len(queries) > _BATCH_SIZE:
            stack.append((queries[_BATCH_SIZE:], nodes[_BATCH_SIZE:]))
            queries = queries[:_BATCH_SIZE]
            nodes = nodes[:_BATCH_SIZE]
        distances = _hamming_distance(fingerprints[queries], forest.fingerprints[nodes])
        yield queries[distances <= radius], nodes[distances <= radius]

        min_edge = _EDGES_PER_NODE * nodes + np.maximum(distances - radius, 0)
        max_edge = _EDGES_PER_NODE * nodes + np.minimum(
            distances + radius, _MAX_DISTANCE
        )
        first_child = np.searchsorted(forest.edges, min_edge)
        num_children = np.searchsorted(forest.edges, max_edge, "right") - first_child
        if num_children.any():
            stack.append(
                (
                    np.repeat(queries, num_children),
                    concat_ranges(first_child, num_children),
                )
            )


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
