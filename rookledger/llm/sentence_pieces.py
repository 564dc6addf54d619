"""Encode text to SentencePiece token ids and decode ids back to text.

The ``sentencepiece`` package loads the model and applies its normalisation rules. The text is then
split into words, and each distinct word is segmented once per task by the batched search in
``viterbi``. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from rookledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_strings,
)
from rookledger.llm.texts import BatchFunction, sanitize_text, with_computed_columns
from rookledger.llm.viterbi import UNKNOWN, Segmenter
from rookledger.llm.vocabularies import WordEncodingCache

_WORD_BOUNDARY_MARKER = "▁"


def encode_texts(
    docs: DataFrame, model: Broadcast, by_merges: bool = True, verify: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, using a broadcast model file.

    Set ``by_merges`` to True for a BPE model and False for a unigram model. User-defined symbols
    are not supported. With ``verify``, the ids are decoded again and ``round_trip`` records whether
    the result equals the input. It is false when normalisation is lossy, as it is for U+2581 in
    every model.

    Null or empty text produces no ids. All rows, including duplicates, and all other columns are
    preserved; existing columns with the output names are replaced. Words of any length use the same
    search. A long text is held fully in memory, with its words and ids, while it is encoded.
    """
    segmenter = SentencePieceCodec(model.value).segmenter(by_merges)

    def make_batch_fn() -> BatchFunction:
        codec = SentencePieceCodec(model.value)
        cache = WordEncodingCache(lambda words: codec.encode_words(words, segmenter))

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = cache.encode(*codec.words(texts))
            return [ids, pc.equal(codec.decode(ids), texts)] if verify else [ids]

        return encode_batch

    output_ddl = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return with_computed_columns(docs, [sanitize_text()], output_ddl, make_batch_fn)


def decode_ids(df: DataFrame, model: Broadcast) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    A null list is treated as empty. Control ids produce no output, null or out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def make_batch_fn() -> BatchFunction:
        codec = SentencePieceCodec(model.value)
        return lambda ids: [codec.decode(ids)]

    return with_computed_columns(
        df, [col("ids").cast("array<bigint>")], "text string", make_batch_fn, 2**19
    )


class SentencePieceCodec:
    """Per-task encoder and decoder for a SentencePiece model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        self._pieces: list[str | None] = processor.id_to_piece(ids)
        self._id_of_byte = np.full(256, processor.unk_id(), np.int32)
        self._adds_mark = processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER)

        surfaces = [
            piece.replace(_WORD_BOUNDARY_MARKER, " ").encode() for piece in self._pieces
        ]
        for piece_id in np.flatnonzero(processor.is_byte(ids)):
            byte = int(self._pieces[piece_id][1:-1], 16)
            self._id_of_byte[byte], self._pieces[piece_id], surfaces[piece_id] = (
                piece_id,
                None,
                bytes([byte]),
            )
        for piece_id in np.flatnonzero(processor.is_control(ids)):
            self._pieces[piece_id], surfaces[piece_id] = None, b""
        unk_id = processor.unk_id()
        self._pieces[unk_id], surfaces[unk_id] = (
            None,
            processor.decode([unk_id]).encode(),
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_marked = np.array(
            [(piece or "").startswith(_WORD_BOUNDARY_MARKER) for piece in self._pieces]
        )

    def segmenter(self, by_merges: bool) -> Segmenter:
        """Build a segmenter for this model, raising ``ValueError`` if any piece spans words."""
        if any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in self._pieces
            if piece
        ):
            raise ValueError("the model has pieces that span words")
        scores = self._model.get_score(list(range(len(self._pieces))))
        return Segmenter(self._pieces, scores, by_merges)

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the normalised words, with leading boundary markers, and per-text word offsets."""
        normalised = [self._model.normalize(text) for text in texts.to_pylist()]
        data, text_offsets = flatten_strings(pa.array(normalised, pa.string()))
        first, second, third = _WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(data == first)
        markers = markers[(data[markers + 1] == second) & (data[markers + 2] == third)]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[markers[np.diff(markers, prepend=-4) != 3]] = is_boundary[
            text_offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def encode_words(self, words: pa.Array, segmenter: Segmenter) -> pa.ListArray:
        """Encode each normalised word as a list of token ids."""
        sizes = pc.utf8_length(words).to_numpy()
        order = np.argsort(sizes, kind="stable")
        return self._search(words.take(order), sizes[order], segmenter).take(
            np.argsort(order)
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._pieces)), ids, self._model.unk_id()
        )
        data, piece_offsets = flatten_strings(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        ]
        # The model's dummy prefix marker is on the first piece that produces any output.
        first_piece = np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        starts = text_offsets[:-1] + (
            np.r_[self._is_marked[ids], False][first_piece] & self._adds_mark
        )
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(starts, text_offsets[1:])
        )
        return pa.array(texts, pa.string())

    def _search(
        self, words: pa.Array, sizes: np.ndarray, segmenter: Segmenter
    ) -> pa.ListArray:
        text = flatten_strings(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        pieces, ends = segmenter.segment(code_points, sizes)

        # Unknown characters use byte fallback if available; otherwise each run gets one unknown id.
        unk_indices = np.flatnonzero(pieces == UNKNOWN)
        id_counts = np.ones(len(pieces), int)
        word_offsets = np.searchsorted(ends, sizes_to_offsets(sizes))
        if self._id_of_byte[0] == self._model.unk_id():
            id_counts[
                np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], word_offsets)
            ] = 0
            fallback_ids = self._model.unk_id()
        else:
            unk_bytes = [text[pos].encode() for pos in ends[unk_indices].tolist()]
            id_counts[unk_indices] = [len(char_bytes) for char_bytes in unk_bytes]
            fallback_ids = self._id_of_byte[
                np.frombuffer(b"".join(unk_bytes), np.uint8)
            ]
        ids = np.repeat(pieces, id_counts)
        ids[ids == UNKNOWN] = fallback_ids
        return to_list_array(ids, sizes_to_offsets(id_counts)[word_offsets])
