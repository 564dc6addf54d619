"""Split texts into size-bounded batches of space-delimited words within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rookledger.llm.arrays import to_binary_array, flatten_strings, concat_ranges

BATCH_BYTES = 2**19

_SPACE = ord(" ")
_LOWER = bytes(range(256)).lower()

# Translation tables for the two word-splitting modes. Both lowercase A-Z and map separators to
# spaces. Non-ASCII characters are always treated as word characters.
LETTERS_AND_DIGITS = bytes(
    x if x >= 128 or bytes([x]).isalnum() else _SPACE for x in _LOWER
)
ALL_BUT_WHITE_SPACE = bytes(_SPACE if bytes([x]).isspace() else x for x in _LOWER)


class WordBatch(NamedTuple):
    """A batch of space-terminated words in ``data``, with their byte offsets in ``starts``.

    ``bounds`` holds each text's word offsets. The first ``repeated`` words overlap with the
    previous batch.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    repeated: int

    def counts(self) -> np.ndarray:
        """Return the word count of each text, excluding the overlap."""
        return np.diff(self.bounds) - self.repeated

    def runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of new n-grams per text, and their start and end offsets in ``data``."""
        n_seen = max(0, self.repeated - ngram_size + 1)
        counts = np.maximum(np.diff(self.bounds) - ngram_size + 1 - n_seen, 0)
        first_word_idx = concat_ranges(self.bounds[:-1] + n_seen, counts)
        return (
            counts,
            self.starts[first_word_idx],
            self.starts[first_word_idx + ngram_size] - 1,
        )

    def strings(self) -> pa.BinaryArray:
        """Return the words as a binary array, including their trailing spaces."""
        return to_binary_array(self.data, self.starts)


def iter_word_batches(
    texts: pa.Array, translation_table: bytes, overlap: int = 0
) -> Iterator[WordBatch]:
    """Yield one word batch for a group of short texts, or several for a single long text.

    A long text is split at word boundaries into chunks of about ``BATCH_BYTES``. Each chunk starts
    with the last ``overlap`` words of the previous one.
    """
    data, offsets = flatten_strings(texts)
    if len(texts) > 1 or len(data) <= BATCH_BYTES:
        yield _build_word_batch(data.tobytes().translate(translation_table), offsets, 0)
        return
    pending, n_repeated = [], 0
    for start in range(0, len(data), BATCH_BYTES):
        block = data[start : start + BATCH_BYTES].tobytes().translate(translation_table)
        end = block.rfind(b" ") + 1 if start + BATCH_BYTES < len(data) else len(block)
        if end:
            chunk = b"".join([*pending, block[:end]])
            batch = _build_word_batch(chunk, np.array([0, len(chunk)]), n_repeated)
            yield batch
            n_repeated = min(overlap, batch.bounds[-1])
            pending = [batch.data[batch.starts[-1 - n_repeated] :].tobytes()]
        pending.append(block[end:])


def _build_word_batch(texts: bytes, offsets: np.ndarray, n_repeated: int) -> WordBatch:
    data = np.insert(np.frombuffer(texts, np.uint8), offsets[1:], _SPACE)
    in_word = data != _SPACE
    after_word = np.r_[False, in_word[:-1] & ~in_word[1:]]
    offsets = np.searchsorted(
        np.flatnonzero(after_word), offsets + np.arange(len(offsets))
    )
    data = data[in_word | after_word]
    return WordBatch(
        data, np.r_[0, np.flatnonzero(data == _SPACE) + 1], offsets, n_repeated
    )
