"""A bit-sliced index over a block of integer vectors, and top-k inner products from it.

A column of numbers is held as slices: one bitmap per binary digit, with a bit for each row. Adding
two columns is then a ripple-carry adder on bitmaps, which serves 64 rows per machine word, and the
highest rows follow from the slices of the sum alone (Rinfret, O'Neil and O'Neil, 2001).
"""

from collections.abc import Iterator
from itertools import zip_longest

import numpy as np

# Bitmaps from the least significant digit upward. Their last axis is the words of 64 rows.
Slices = list[np.ndarray]

# Rows are ranked by their true scores, but a score is reported only up to this size.
SCORE_LIMIT = 2**63 - 1

_NONE = np.uint64(0)

# The sums of all subsets of this many attributes are made once and shared by all queries.
_GROUP = 4

# Queries are answered together until a bitmap of their sums has this many words.
_WORDS_AT_ONCE = 2**14


def attribute_slices(vectors: np.ndarray) -> np.ndarray:
    """The bitmaps by digit and attribute, for whole numbers of any size that doubles hold.

    The value of the top digit is added to every number, so that none is negative. That adds the
    same to all scores of a query, and changes no order.
    """
    *digits, is_negative = map(_bitmap, _twos_complement(vectors.T))
    return np.stack([*digits, ~is_negative])


class BitSlicedIndex:
    """The search over ``attribute_slices`` of rows whose ``ids`` ascend."""

    def __init__(self, ids: np.ndarray, slices: np.ndarray):
        n_digits, width, words = slices.shape
        self._ids, self._shift = ids, 2 ** (n_digits - 1)
        self._sum_digits = _digits(width * (2**n_digits - 1))
        padded = np.pad(slices, [(0, 0), (0, -width % _GROUP), (0, 0)])
        digits = padded.reshape(n_digits, -1, _GROUP, words)

        sums = [np.zeros_like(digits[0][:, :1])] * _digits(_GROUP * (2**n_digits - 1))
        for member in range(_GROUP):
            with_it = add(
                sums, [bitmaps[:, member, None] for bitmaps in digits], len(sums)
            )
            sums = [np.concatenate(halves, axis=1) for halves in zip(sums, with_it)]
        self._subset_sums = sums

    def top(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For the ``k`` best rows of each query: the query's position, the row's id, the score.

        Rows with the query's own id are left out, and ties go to the earlier row.
        """
        words = self._subset_sums[0].shape[-1] * (_digits(np.abs(queries).max()) + 1)
        step, found = max(1, _WORDS_AT_ONCE // words), []
        for first in range(0, len(queries), step):
            some = slice(first, first + step)
            scores, surplus = self._scores(queries[some])
            query, row = highest(scores, _bitmap(ids[some, None] != self._ids), k)
            score = np.clip(
                _values(scores, query, row) - surplus[query], -SCORE_LIMIT, SCORE_LIMIT
            )
            found.append((first + query, self._ids[row], score.astype(np.int64)))
        return [np.concatenate(column) for column in zip(*found)]

    def _scores(self, queries: np.ndarray) -> tuple[Slices, np.ndarray]:
        """Each query's inner products with all rows plus a surplus, and that surplus.

        For each binary digit of the weights, the attributes whose weight has it are summed. The
        top digit is negative in two's complement, so the complement of its sum is taken.
        """
        padded = np.pad(queries, [(0, 0), (0, -queries.shape[1] % _GROUP)])
        has_digit = np.stack(
            [*_twos_complement(padded.reshape(len(queries), -1, _GROUP))]
        )
        n_digits = len(has_digit)
        subsets = (has_digit << np.arange(_GROUP)).sum(axis=-1)
        sums: Slices = []
        for group in range(subsets.shape[-1]):
            chosen = [
                bitmaps[group][subsets[..., group]] for bitmaps in self._subset_sums
            ]
            sums = add(sums, chosen, self._sum_digits)
        scores = [~bitmaps[-1] for bitmaps in sums]
        for digit in reversed(range(n_digits - 1)):
            part = [bitmaps[digit] for bitmaps in sums]
            scores = add([_NONE, *scores], part, len(sums) + n_digits - digit)
        complement = (2 ** len(sums) - 1) * 2 ** (n_digits - 1)
        surplus = [
            complement + self._shift * sum(map(int, query))
            for query in queries.tolist()
        ]
        return scores, np.array(surplus, object)


def add(a: Slices, b: Slices, digits: int) -> Slices:
    """The sum of two columns, which is known to have at most so many ``digits``."""
    total, carry = [], _NONE
    for x, y in zip_longest(a, b, fillvalue=_NONE):
        differ = x ^ y
        total.append(differ ^ carry)
        carry = x & y | differ & carry
    return [*total, carry][:digits]


def highest(
    scores: Slices, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The query and row of each query's ``k`` highest eligible scores.

    From the top digit down, the rows that are still tied and have the digit are all taken if there
    is room, and otherwise only they stay in the race. The rows left at the boundary have exactly
    equal scores, and the first of them fill what room there is.
    """
    taken, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(scores):
        ahead = tied & bitmap
        fits = _count(taken | ahead) <= k
        taken = np.where(fits, taken | ahead, taken)
        tied = np.where(fits, tied ^ ahead, ahead)
    query, row = np.nonzero(_flags(tied))
    place = np.arange(len(query)) - np.searchsorted(query, query)
    within_room = place < k - _count(taken)[query, 0]
    winners = _flags(taken)
    winners[query[within_room], row[within_room]] = True
    return np.nonzero(winners)


def _twos_complement(values: np.ndarray) -> Iterator[np.ndarray]:
    """Whether each value has each digit, from the lowest up to the sign."""
    for _ in range(_digits(np.abs(values).max()) + 1):
        halves = np.floor(values / 2)
        yield values != 2 * halves
        values = halves


def _values(slices: Slices, query: np.ndarray, row: np.ndarray) -> np.ndarray:
    """What the slices hold for some queries and rows, as Python integers."""
    digits = np.stack(slices).view(np.uint8)[:, query, row // 8] >> 7 - row % 8 & 1
    return np.array(
        [2**place for place in range(len(slices))], object
    ) @ digits.astype(object)


def _digits(value: float) -> int:
    return max(1, int(value).bit_length())


def _bitmap(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1).view(np.uint64)


def _flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1).view(bool)


def _count(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)
