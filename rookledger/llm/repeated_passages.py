"""Deduplicate passages across documents using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions both land on it
after a common shift of less than one period (Burkhardt and Kärkkäinen, 2003). Two equal windows
at any offsets therefore share a shorter n-gram, an anchor, that starts on the cover in both.

1. Hash and shuffle only the anchors: 6 in every 31 positions for 50-word windows.
2. Extend each anchor that occurs more than once to the windows around it. Only those windows get a
   full 96-bit hash, and each is owned by the smallest ``doc_id`` that contains it.
3. Remove from each document the words of extended windows owned by another document.

Both shuffles by hash feed a count or a minimum, so partial aggregation reduces even a passage found
in a third of all documents to one row per task, and no join by hash is needed. Each document only
receives lists of the anchors and windows it owns, bounded by its length, and infers the rest.

Rows with a duplicate id would share those lists. Instead, they extend all their anchors and look up
their windows in a join that Spark can split under skew, which yields a separate list per text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_list,
    count,
    lit,
    sequence,
    xxhash64,
)

from rookledger.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    offsets_to_row_indices,
    split_words,
)
from rookledger.llm.texts import flat_map, sanitize_text
from rookledger.operators.keyed import skew_join
from rookledger.sources.scratch import materialize, releasing_shuffles

WINDOW_WORDS = 50

# Perfect difference sets by period: every nonzero residue is the difference of exactly one pair.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# An odd multiplier with well-mixed bits, and its inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats within a document are kept. Every row, including duplicates, yields
    ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as zero-based ``[start, end)`` word
    offsets, and ``kept_text`` joined by single spaces. Other columns are ignored.

    A null text has no words. Rows with the same id are not deduplicated against each other, and a
    row with a null id neither loses words nor causes removals from other rows.
    """
    geometry = _Geometry(window_words)
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    input_columns = [sanitize_text(), col("doc_id")]
    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    ids_are_unique = duplicate_ids.isEmpty()

    def exclude_duplicate_ids(df: DataFrame) -> DataFrame:
        return (
            df
            if ids_are_unique
            else skew_join(df, duplicate_ids, ["doc_id"], "left_anti")
        )

    schema = "hash long, doc_id long, number int"
    anchors = flat_map(
        docs, input_columns, schema, lambda: partial(_extract_anchors, geometry)
    )
    with releasing_shuffles(docs.sparkSession):
        shared = materialize(
            _find_shared_anchors(
                exclude_duplicate_ids(_find_singleton_anchors(anchors))
            )
        )

    # Both document joins reuse the same shuffle of the texts.
    windows = flat_map(
        skew_join(docs, shared, ["doc_id"], "left").filter(
            "shared IS NULL OR size(shared) > 0"
        ),
        [*input_columns, col("shared")],
        "hash long, more_hash int, doc_id long",
        lambda: partial(_hash_extended_windows, geometry),
    )
    owners = windows.groupBy("hash", "more_hash").agg(F.min("doc_id").alias("doc_id"))
    owners = owners if ids_are_unique else materialize(owners)
    doc_lookup = shared.join(
        _collect_per_document(exclude_duplicate_ids(owners), "hash"), "doc_id", "full"
    )
    annotated = skew_join(exclude_duplicate_ids(docs), doc_lookup, ["doc_id"], "left")
    if not ids_are_unique:
        duplicate_id_docs = skew_join(docs, duplicate_ids, ["doc_id"], "left_semi")
        annotated_by_text = _with_owned_windows(geometry, duplicate_id_docs, owners)
        annotated = annotated.unionByName(annotated_by_text, allowMissingColumns=True)

    return flat_map(
        annotated,
        [*input_columns, col("shared"), col("own")],
        "doc_id long, n_words long, n_removed long, removed array<array<int>>, kept_text string",
        lambda: partial(_remove_repeated_words, geometry),
    )


def _find_singleton_anchors(anchors: DataFrame) -> DataFrame:
    """Return the anchors and anchor-count records whose hash occurs exactly once."""
    hash_counts = anchors.groupBy("hash").agg(
        count("*").alias("n"),
        F.min("doc_id").alias("doc_id"),
        F.min("number").alias("number"),
    )
    return hash_counts.filter("n = 1")


def _find_shared_anchors(singletons: DataFrame) -> DataFrame:
    """Return the indices of each document's repeated anchors in a ``shared`` array.

    A document whose count record is not in ``singletons`` is omitted, so all its anchors are extended.
    """
    per_doc = _collect_per_document(singletons, "number").withColumn(
        "total", -array_min("own")
    )
    shared_indices = array_except(sequence(lit(0), col("total") - 1), "own")
    return per_doc.filter("total > 0").select("doc_id", shared_indices.alias("shared"))


def _with_owned_windows(
    geometry: "_Geometry", docs: DataFrame, owners: DataFrame
) -> DataFrame:
    """Add ``own``: the window hashes of each row's text that ``owners`` assigns to its id."""
    hashed_docs = docs.withColumn("text_hash", xxhash64("text"))
    windows = flat_map(
        hashed_docs,
        [sanitize_text(), col("text_hash"), lit(None).cast("array<int>")],
        "hash long, more_hash int, text_hash long",
        lambda: partial(_hash_extended_windows, geometry),
    )
    owned_windows = skew_join(windows.distinct(), owners, ["hash", "more_hash"])
    owned_hashes = owned_windows.groupBy("doc_id", "text_hash").agg(
        collect_list("hash").alias("own")
    )
    return skew_join(hashed_docs, owned_hashes, ["doc_id", "text_hash"], "left").drop(
        "text_hash"
    )


def _collect_per_document(df: DataFrame, column: str) -> DataFrame:
    # Repartition first: a task has too few rows per document for map-side aggregation to pay off.
    repartitioned = df.select("doc_id", column).repartition("doc_id")
    return repartitioned.groupBy("doc_id").agg(collect_list(column).alias("own"))


@dataclass(frozen=True)
class _Geometry:
    """Window, period and anchor lengths, in words.

    Anchors span at least a third of a window to limit chance matches.
    """

    window: int

    @property
    def period(self) -> int:
        return max(
            period for period in DIFFERENCE_COVERS if period <= 1 + 2 * self.window // 3
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


class _FlattenedWords:
    """The words of a batch of documents in one flat array. Positions index the whole batch."""

    def __init__(self, geometry: _Geometry, texts: pa.Array, ids: pa.Array):
        self.geometry = geometry
        self.words, self.bounds = split_words(texts)
        self.document = offsets_to_row_indices(self.bounds)
        self.ids = ids.fill_null(0).to_numpy()
        self._ahead = self.bounds[self.document + 1] - np.arange(len(self.words))
        self._takes_part = np.asarray(ids.is_valid()) & (
            np.diff(self.bounds) >= geometry.window
        )

        encoded = self.words.dictionary_encode()
        digests = map(
            xxhash.xxh3_128_digest, np.asarray(encoded.dictionary.cast(pa.binary()))
        )
        self._halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
        self._codes = encoded.indices.to_numpy()
        self._powers = np.cumprod(np.full(len(self.words), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(self.words), _HASH_BASE_INVERSE, np.uint64)
        )

    def hashes(self, starts: np.ndarray, length: int, half: int = 0) -> np.ndarray:
        """Return a polynomial rolling hash per ``length``-word span, using half of each digest."""
        prefix_sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(self._halves[half][self._codes] * self._powers, out=prefix_sums[1:])
        return (
            (prefix_sums[starts + length] - prefix_sums[starts])
            * self._inverses[starts]
        ).view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor start positions and the per-document offsets into them."""
        period = self.geometry.period
        on_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
        position_in_doc = np.arange(len(self.words)) - self.bounds[self.document]
        is_eligible = self._takes_part[self.document] & (
            self._ahead >= self.geometry.anchor
        )
        starts = np.flatnonzero(on_cover[position_in_doc % period] & is_eligible)
        return starts, np.searchsorted(starts, self.bounds)

    def extended_windows(self, anchor_indices: pa.ListArray) -> np.ndarray:
        """Return the starts of windows containing a listed anchor. A null list selects all anchors."""
        starts, anchor_offsets = self.anchors()
        flat_indices, list_offsets = flatten_lists(anchor_indices)
        is_selected = np.repeat(
            np.asarray(anchor_indices.is_null()), np.diff(anchor_offsets)
        )
        is_selected[
            anchor_offsets[offsets_to_row_indices(list_offsets)] + flat_indices
        ] = True
        shared = starts[is_selected]
        earliest_starts = np.maximum(
            shared - self.geometry.period + 1, self.bounds[self.document[shared]]
        )
        is_candidate = self.covered(earliest_starts, shared + 1)
        return np.flatnonzero(is_candidate & (self._ahead >= self.geometry.window))

    def not_own(self, starts: np.ndarray, own: pa.ListArray) -> np.ndarray:
        """Return the starts of windows whose hash is not in their document's ``own`` list."""
        owned_hashes, offsets = flatten_lists(own)
        doc_salts = np.cumprod(np.full(len(own), _HASH_BASE, np.uint64)).view(np.int64)
        salted = (
            self.hashes(starts, self.geometry.window) ^ doc_salts[self.document[starts]]
        )
        return starts[
            ~np.asarray(
                pc.is_in(
                    salted,
                    pa.array(owned_hashes ^ doc_salts[offsets_to_row_indices(offsets)]),
                )
            )
        ]

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions inside any ``[start, end)`` range."""
        start_counts, end_counts = (
            np.bincount(x, minlength=len(self.words) + 1) for x in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0


def _extract_anchors(geometry: _Geometry, texts: pa.Array, ids: pa.Array) -> list:
    """Return each anchor's hash, document id and index within the document.

    Each row with anchors also emits a count record: its id as the hash and its negated anchor
    count as the index.
    """
    words = _FlattenedWords(geometry, texts, ids)
    starts, anchor_offsets = words.anchors()
    doc_indices = words.document[starts]
    docs_with_anchors = np.flatnonzero(np.diff(anchor_offsets))
    return [
        np.r_[words.hashes(starts, geometry.anchor), words.ids[docs_with_anchors]],
        words.ids[np.r_[doc_indices, docs_with_anchors]],
        np.r_[
            np.arange(len(starts)) - anchor_offsets[doc_indices],
            -np.diff(anchor_offsets)[docs_with_anchors],
        ],
    ]


def _hash_extended_windows(
    geometry: _Geometry, texts: pa.Array, ids: pa.Array, shared: pa.ListArray
) -> list:
    words = _FlattenedWords(geometry, texts, ids)
    starts = words.extended_windows(shared)
    secondary_hashes = words.hashes(starts, geometry.window, half=1) >> 32
    return [
        words.hashes(starts, geometry.window),
        secondary_hashes,
        words.ids[words.document[starts]],
    ]


def _remove_repeated_words(
    geometry: _Geometry,
    texts: pa.Array,
    ids: pa.Array,
    shared: pa.ListArray,
    own: pa.ListArray,
) -> list:
    words = _FlattenedWords(geometry, texts, ids)
    repeated_starts = words.not_own(words.extended_windows(shared), own)
    is_removed = words.covered(repeated_starts, repeated_starts + geometry.window)
    kept_offsets = sizes_to_offsets(~is_removed)[words.bounds]
    kept_words = to_list_array(words.words.filter(~is_removed), kept_offsets)
    n_words = np.diff(words.bounds)
    removed_spans = _positions_to_spans(np.flatnonzero(is_removed), words)
    return [
        ids,
        n_words,
        n_words - np.diff(kept_offsets),
        removed_spans,
        pc.binary_join(kept_words, " "),
    ]


def _positions_to_spans(positions: np.ndarray, words: _FlattenedWords) -> pa.ListArray:
    """Merge consecutive ``positions`` into ``[start, end)`` word spans for each document."""
    doc_indices = words.document[positions]
    _, run_offsets, run_lengths = np.unique(
        positions + doc_indices - np.arange(len(positions)),
        return_index=True,
        return_counts=True,
    )
    starts = positions[run_offsets] - words.bounds[doc_indices[run_offsets]]
    spans = to_list_array(
        np.c_[starts, starts + run_lengths].ravel(), 2 * np.arange(len(starts) + 1)
    )
    return to_list_array(
        spans, np.searchsorted(doc_indices[run_offsets], np.arange(len(words.bounds)))
    )
