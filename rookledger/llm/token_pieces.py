"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

import os
from collections.abc import Callable
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rookledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_strings,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from rookledger.llm.texts import BatchFunction, flat_map, sanitize_text
from rookledger.llm.vocabularies import WordEncodingCache

_ID = np.dtype("<u4")
_WORDS_PER_CALL = 500

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def tokenize_to_pieces(
    docs: DataFrame,
    vocabulary: Broadcast,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and return ``doc_id, piece, start, length, ids`` rows.

    Only documents longer than ``capacity`` tokens are split, into full pieces plus a remainder.
    ``ids`` is binary: little-endian unsigned 32-bit integers. Null or empty text produces only
    ``end_id``. Every row produces its own pieces, even if its id is null or duplicated. Other
    columns are ignored.

    ``vocabulary`` is a broadcast ``tokenizers`` file. Set ``by_word`` for a BPE tokenizer that has
    an end-of-word suffix, drops whitespace and separates letters from punctuation: the ids are the
    same, but each distinct word is encoded only once.
    """

    def make_batch_fn() -> BatchFunction:
        tokenizer = Tokenizer.from_buffer(vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            WordEncoder(tokenizer).encode
            if by_word
            else partial(_encode_texts, tokenizer)
        )
        return partial(_encode_and_split, encode, capacity, end_id)

    output_ddl = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return flat_map(
        docs,
        [sanitize_text(), col("doc_id").cast("bigint")],
        output_ddl,
        make_batch_fn,
        4 * 2**20,
    )


class WordEncoder:
    """Encode each distinct word once per task, using a BPE tokenizer with an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._memory = tokenizer, WordEncodingCache(self._encode_words)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.array([token.endswith(suffix) for token in tokens])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_strings(texts)
        split_points = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
        split_points = split_points[_IS_LETTER[data[split_points - 1]]]
        data = np.insert(data, split_points, ord(" "))
        offsets = offsets + np.searchsorted(split_points, offsets)
        return self._memory.encode(
            *split_words(to_binary_array(data, offsets).view(pa.string()))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        order = np.argsort(~is_alpha, kind="stable")
        words, encoded = np.asarray(words), []
        for indices in np.split(
            order, range(_WORDS_PER_CALL, len(order), _WORDS_PER_CALL)
        ):
            encode = self._as_one_text if is_alpha[indices].all() else self._one_by_one
            ids, offsets = encode(words[indices].tolist())
            encoded.append(to_list_array(ids, offsets))
        return pa.concat_arrays(encoded).take(np.argsort(order, kind="stable"))

    def _as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one joined string, which is twice as fast as ``_one_by_one``.

        Every word produces an end-of-word token, so these tokens mark the word boundaries when
        their count equals the word count. Otherwise, fall back to ``_one_by_one``.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        offsets = np.r_[0, np.flatnonzero(self._ends_word[ids]) + 1]
        return (
            (ids, offsets)
            if len(offsets) == len(words) + 1
            else self._one_by_one(words)
        )

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return np.array(encoding.ids, np.int32), sizes_to_offsets(sizes)


def _encode_and_split(
    encode: Callable[[pa.Array], pa.ListArray],
    capacity: int,
    end_id: int,
    texts: pa.Array,
    doc_ids: pa.Array,
) -> list:
    ids, offsets = flatten_lists(encode(texts))
    ids = np.insert(ids.astype(_ID), offsets[1:], end_id)
    sizes = np.diff(offsets) + 1
    n_pieces = -(-sizes // capacity)
    doc_idx = offsets_to_row_indices(sizes_to_offsets(n_pieces))
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(capacity, sizes[doc_idx] - piece_idx * capacity)
    packed_ids = to_binary_array(
        ids.view(np.uint8), _ID.itemsize * sizes_to_offsets(lengths)
    )
    return [doc_ids.take(doc_idx), piece_idx, piece_idx * capacity, lengths, packed_ids]


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))
