"""Vectorized Viterbi segmentation of words into vocabulary pieces, using NumPy.

The lattice is built by looking up each substring's hash in the sorted piece keys. Words are then
sorted by length and processed in lockstep, one character at a time: a vectorized argmax over the
pieces ending at that position gives each word's backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
maximizing their sum would not reproduce the tokenization the model was trained on. The BPE encoding
is the unique path on which no merge across adjacent pieces would precede the merges within them. A
BPE transition therefore scores 0 if its two pieces meet this condition, and negative infinity
otherwise. Every prefix then has exactly one path, and the ids match those of standard BPE merging.

Long words, such as text without spaces, are split into lanes that are processed in lockstep too.
Each lane starts from a guess of the preceding backpointers and is recomputed if the guess is wrong.
"""

import math
from collections.abc import Sequence

import numpy as np

from rookledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
    concat_ranges,
)

# Sentinel ids in the lattice and results: no matching piece, and an out-of-vocabulary character.
_ABSENT, UNKNOWN = -2, -1

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_DIRECTORY_BITS = 18
_UNKNOWN_PENALTY = 10.0

_LANE_CHARACTERS = 256
_CHARACTERS_PER_BATCH = 2**17


class Segmenter:
    """Viterbi segmenter over ``pieces``. A piece's id is its index; None entries are skipped."""

    def __init__(
        self, pieces: Sequence[str | None], scores: Sequence[float], by_merges: bool
    ):
        self._by_merges = by_merges
        ids = {piece: i for i, piece in enumerate(pieces) if piece}
        # Arrays indexed by piece id have two trailing entries for the negative sentinel ids.
        self._length = np.array([*(len(piece or "") for piece in pieces), 0, 1])
        min_score = min(scores[i] for i in ids.values())
        unknown_score = -np.inf if by_merges else min_score - _UNKNOWN_PENALTY
        self._score = np.array([*scores, -np.inf, unknown_score])
        self._formed_at = np.where(self._length > 1, self._score, np.inf)
        self._halves = np.zeros((2, len(self._length)), np.intp)
        if by_merges:
            merges = {
                piece: _find_last_merge(piece, ids, scores)
                for piece in ids
                if len(piece) > 1
            }
            for piece, merge_pair in merges.items():
                self._halves[:, ids[piece]] = merge_pair or _ABSENT
            ids = {piece: i for piece, i in ids.items() if merges.get(piece, True)}

        self._longest = max(map(len, ids))
        # Each step looks back at most two pieces.
        self._context = 2 * self._longest
        prefixes = {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        entries = sorted(
            (_hash_text(prefix), ids.get(prefix, _ABSENT)) for prefix in prefixes
        )
        self._keys = np.array([*(key for key, _ in entries), 2**64 - 1], np.uint64)
        self._piece_of_key = np.array(
            [*(piece for _, piece in entries), _ABSENT], np.int32
        )
        bucket_starts = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64) << np.uint64(
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, bucket_starts)

    def segment(
        self, code_points: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment concatenated words, returning each piece's id and last character position."""
        offsets = sizes_to_offsets(sizes)
        width = max(_LANE_CHARACTERS, self._context)
        n_lanes = -(-sizes // width)
        word_idx = offsets_to_row_indices(sizes_to_offsets(n_lanes))
        depths = width * concat_ranges(np.zeros_like(n_lanes), n_lanes)
        starts = offsets[word_idx] + depths
        lengths = np.minimum(width, sizes[word_idx] - depths)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = True

        backpointers = np.full(len(code_points), UNKNOWN, np.int32)
        scores = np.zeros(len(code_points))
        for batch in slice_by_size(lengths, _CHARACTERS_PER_BATCH):
            span_start = starts[batch][0] - min(depths[batch][0], self._context)
            span = slice(span_start, starts[batch][-1] + lengths[batch][-1])
            lattice = self._lattice(
                code_points[span], np.r_[~is_boundary[span][1:], False]
            )
            lanes = np.stack(
                [starts[batch] - span_start, lengths[batch], depths[batch]]
            )
            self._settle(lanes, lattice, backpointers[span], scores[span])

        # Backtrack from the end of each word using pointer doubling.
        jumps = np.arange(len(is_boundary), dtype=np.int32)
        jumps[1:] -= self._length[backpointers]
        for _ in range(int(sizes.max(initial=0)).bit_length()):
            is_boundary[jumps[is_boundary]] = True
            jumps = jumps[jumps]
        return backpointers[is_boundary[1:]], np.flatnonzero(is_boundary[1:])

    def _settle(
        self,
        lanes: np.ndarray,
        lattice: np.ndarray,
        backpointers: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Fill ``backpointers`` and ``scores`` as if each word were searched sequentially.

        The search converges quickly from any initial state, so the first pass almost always gets
        each lane's final state right, and the second pass starts the next lane from it. Long
        repetitions are the exception: their lanes are recomputed in order, with memoization.
        """

        def get_initial_state(start: int) -> bytes:
            lookback = slice(start - self._longest, start)
            return (
                backpointers[lookback]
                if self._by_merges
                else scores[lookback] - scores[start - 1]
            ).tobytes()

        self._advance(lanes, lattice, backpointers, scores)
        continuation_lanes = lanes[:, lanes[2] > 0]
        assumed_states = [*map(get_initial_state, continuation_lanes[0])]
        cache = {}
        self._advance(continuation_lanes, lattice, backpointers, scores)
        for lane, assumed_state in zip(continuation_lanes.T, assumed_states):
            start, end = lane[0], lane[0] + lane[1]
            if (state := get_initial_state(start)) != assumed_state:
                cache_key = state, lattice[start - self._longest : end].tobytes()
                if cache_key not in cache:
                    self._advance(lane[:, None], lattice, backpointers, scores)
                    cache[cache_key] = (
                        backpointers[start:end].copy(),
                        scores[start:end].copy(),
                    )
                backpointers[start:end], scores[start:end] = cache[cache_key]

    def _advance(
        self,
        lanes: np.ndarray,
        lattice: np.ndarray,
        backpointers: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Run the forward pass on ``lanes``, each a start, length and depth (offset in its word)."""
        starts, lengths, depths = lanes[:, np.argsort(-lanes[1], kind="stable")]
        neg_lengths = -lengths
        max_depth = depths.max(initial=0)
        for step in range(lengths.max(initial=0)):
            ends = starts[: np.searchsorted(neg_lengths, -step)] + step
            candidates = lattice[ends, : max_depth + step + 1]
            lane_idx, length_idx = np.nonzero(candidates != _ABSENT)
            piece_ids = candidates[lane_idx, length_idx]
            prev_ends = ends[lane_idx] - length_idx - 1
            is_first = length_idx == depths[lane_idx] + step
            if self._by_merges:
                is_valid = is_first.copy()
                non_first = np.flatnonzero(~is_first)
                boundary = prev_ends[non_first]
                is_valid[non_first] = self._stay_apart(
                    backpointers[boundary], piece_ids[non_first], boundary, lattice
                )
                candidate_scores = np.where(is_valid, 0, -np.inf)
            else:
                candidate_scores = (
                    np.where(is_first, 0, scores[prev_ends]) + self._score[piece_ids]
                )
            path_scores = np.full(candidates.shape, -np.inf)
            path_scores[lane_idx, length_idx] = candidate_scores
            best_idx = np.arange(len(ends)), path_scores.argmax(axis=1)
            backpointers[ends], scores[ends] = (
                candidates[best_idx],
                path_scores[best_idx],
            )

    def _lattice(
        self, code_points: np.ndarray, word_continues: np.ndarray
    ) -> np.ndarray:
        """Build the lattice of piece ids, indexed by ``[last character position, length - 1]``.

        The keys include every prefix of every piece, so only matching substrings are extended.
        """
        lattice = np.full((len(code_points), self._longest), _ABSENT, np.int32)
        values = code_points.astype(np.uint64) + np.uint64(1)
        positions = np.arange(len(code_points))
        keys = np.zeros(len(code_points), np.uint64)
        for length_idx in range(self._longest):
            keys = (keys ^ keys >> np.uint64(29) ^ values[positions]) * np.uint64(
                _HASH_MULTIPLIER
            )
            slots = self._probe(keys)
            matches = np.flatnonzero(self._keys[slots] == keys)
            lattice[positions[matches], length_idx] = self._piece_of_key[slots[matches]]
            matches = matches[word_continues[positions[matches]]]
            positions = positions[matches] + 1
            keys = keys[matches]
        np.maximum(lattice[:, 0], UNKNOWN, out=lattice[:, 0])
        return lattice

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's insertion point by a directory lookup on its top bits and a short scan."""
        slots = self._directory[
            (keys >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        ]
        pending = np.flatnonzero(self._keys[slots] < keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < keys[pending]]
        return slots

    def _stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        boundary: np.ndarray,
        lattice: np.ndarray,
    ) -> np.ndarray:
        """Check whether BPE preserves each pair of pieces split after position ``boundary``.

        Undoes the merges that formed the pieces in reverse order. A pair is invalid if, at any
        stage, a merge across the boundary has higher priority or wins the leftmost tie-break.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx, priority = np.arange(len(left)), np.full(len(left), -np.inf)
        wins_tie = np.zeros(len(left), bool)
        while len(pair_idx):
            right_length = self._length[right]
            length_idx = self._length[left] + right_length - 1
            merged_ids = lattice[
                boundary + right_length, np.minimum(length_idx, self._longest - 1)
            ]
            cross_priority = np.where(
                length_idx < self._longest, self._score[merged_ids], -np.inf
            )
            would_merge = (cross_priority > priority) | wins_tie & (
                cross_priority == priority
            )
            is_valid[pair_idx[would_merge]] = False

            left_priority = self._formed_at[left]
            right_priority = self._formed_at[right]
            priority = np.minimum(left_priority, right_priority)
            active = np.flatnonzero(~would_merge & (priority < np.inf))
            pair_idx, boundary, left, right, priority = (
                x[active] for x in (pair_idx, boundary, left, right, priority)
            )
            wins_tie = right_priority[active] == priority
            left = np.where(wins_tie, left, self._halves[1][left])
            right = np.where(wins_tie, self._halves[0][right], right)
        return is_valid


def _hash_text(text: str) -> int:
    key = 0
    for character in text:
        key = (key ^ key >> 29 ^ ord(character) + 1) * _HASH_MULTIPLIER % 2**64
    return key


def _find_last_merge(
    piece: str, ids: dict[str, int], scores: Sequence[float]
) -> tuple[int, int] | None:
    """Return the ids of the pair that BPE merges into ``piece``, or None if it is unreachable."""
    symbols, priority = list(piece), math.inf
    while True:
        pairs = map("".join, zip(symbols, symbols[1:]))
        candidates = [
            (-scores[ids[pair]], i) for i, pair in enumerate(pairs) if pair in ids
        ]
        if not candidates:
            return None
        cost, i = min(candidates)
        if -cost > priority:
            raise ValueError(
                f"{piece!r} outranks one of its parts, so these are no BPE scores"
            )
        if len(symbols) == 2:
            return ids.get(symbols[0], UNKNOWN), ids.get(symbols[1], UNKNOWN)
        symbols[i : i + 2], priority = [symbols[i] + symbols[i + 1]], -cost
