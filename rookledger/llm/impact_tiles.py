"""Exact integer item-document scores, computed by tiled dense matrix multiplication in float64.

A small group of items uses few terms, so each item tile has its own compact vocabulary. The
impacts of a document tile are densified over only those terms, and BLAS multiplies the two
matrices. Doubles sum integers exactly below 2^53, in any order. Each dot product sums at most 2^9
terms, each an impact below 2^20 times a weight below 2^24; larger weights are multiplied one
24-bit digit at a time. The partial products are then accumulated as 64-bit integers.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rookledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

ITEMS_PER_TILE = 32
TERMS_PER_TILE = 2**9
IMPACT_BITS = 20

_DIGIT_BITS = 53 - IMPACT_BITS - (TERMS_PER_TILE - 1).bit_length()


class Sparse(NamedTuple):
    """A compressed sparse row (CSR) matrix: row offsets (``bounds``), ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def transposed(self, n_columns: int) -> "Sparse":
        """Return the transpose of this matrix, given its number of columns."""
        order = np.argsort(self.columns, kind="stable")
        offsets = sizes_to_offsets(np.bincount(self.columns, minlength=n_columns))
        return Sparse(
            offsets, offsets_to_row_indices(self.bounds)[order], self.values[order]
        )

    def dense(self, rows: np.ndarray, n_columns: int, dtype: type) -> np.ndarray:
        """Return the selected rows as a dense array."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        tile = np.zeros((len(rows), n_columns), dtype)
        tile[offsets_to_row_indices(sizes_to_offsets(sizes)), self.columns[indices]] = (
            self.values[indices]
        )
        return tile


class ItemTile(NamedTuple):
    """A block of consecutive ``items``, their ``terms``, and a term-by-item weight matrix."""

    items: np.ndarray
    terms: np.ndarray
    weights: Sparse

    def scores(self, impacts: Sparse, n_docs: int) -> np.ndarray:
        """Compute the item-by-document score matrix from term-by-document impacts."""
        scores = np.zeros((len(self.items), n_docs), np.int64)
        for start in range(0, len(self.terms), TERMS_PER_TILE):
            local_term_ids = np.arange(
                start, min(start + TERMS_PER_TILE, len(self.terms))
            )
            weights = self.weights.dense(local_term_ids, len(self.items), np.int64).T
            impact_tile = impacts.dense(self.terms[local_term_ids], n_docs, np.float64)
            for shift in range(0, int(weights.max()).bit_length(), _DIGIT_BITS):
                digits = weights >> shift & 2**_DIGIT_BITS - 1
                scores += (digits.astype(np.float64) @ impact_tile).astype(
                    np.int64
                ) << shift
        return scores


def build_item_tiles(weights: Sparse) -> Iterator[ItemTile]:
    """Split an item-by-term weight matrix into tiles of consecutive items."""
    for start in range(0, len(weights.bounds) - 1, ITEMS_PER_TILE):
        offsets = weights.bounds[start : start + ITEMS_PER_TILE + 1]
        entries = slice(offsets[0], offsets[-1])
        terms, local_term_ids = np.unique(weights.columns[entries], return_inverse=True)
        by_term = Sparse(
            offsets - offsets[0], local_term_ids, weights.values[entries]
        ).transposed(len(terms))
        yield ItemTile(start + np.arange(len(offsets) - 1), terms, by_term)


def select_top_k_candidates(
    scores: np.ndarray, min_scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores, ties included, that meet its minimum."""
    if k < scores.shape[1]:
        min_scores = np.maximum(min_scores, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero(scores >= min_scores[:, None])
