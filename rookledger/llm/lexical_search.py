"""Top-k document retrieval for a set of query items, using BM25 in integer arithmetic.

Given N documents with at least one term, L terms in total, and n terms in the current document:

    weight = floor(1000 * ln((2N + 2) / (2 * document frequency + 1)))
    m      = 75 + 25nN div L
    impact = 10^9 * tf div (1000 * tf + 12m)

A score is the sum of weight times impact over the item's terms, including repeats. This is BM25
with k1 = 1.2 and b = 0.25, and the result is independent of partitioning.

Items are broadcast in size-bounded batches. For each batch, one corpus scan materializes the
per-document frequencies of the batch's terms. Corpus statistics and scores (see ``impact_tiles``)
are computed from these postings. Texts and postings are never shuffled; each task emits ``k`` rows
per item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length

from rookledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    slice_by_size,
)
from rookledger.llm.impact_tiles import (
    IMPACT_BITS,
    Sparse,
    select_top_k_candidates,
    build_item_tiles,
)
from rookledger.llm.packed import count_numbers, pack_numbers, unpack_numbers
from rookledger.llm.texts import sanitize_text, with_computed_columns
from rookledger.llm.turns import TopKBuffer, iter_query_batches, rank_top_k, shared
from rookledger.llm.words import LETTERS_AND_DIGITS, BATCH_BYTES, iter_word_batches
from rookledger.sources.scratch import ScratchTable, materialize

K = 20

# Text size budget for one batch of query items.
ITEM_BATCH_BYTES = 2 * 2**20

_K1_TENTHS, _B_PERCENT = 12, 25
_MAX_OCCURRENCES = 2**32

# Size limits for a document tile. A single-document tile may exceed the postings limit.
_DOCUMENTS_PER_TILE = 1_024
_POSTINGS_PER_TILE = 2**21


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = K, lot_bytes: int = ITEM_BATCH_BYTES
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0, as ``item_id, rank, doc_id, score``.

    Terms consist of digits, letters and any non-ASCII characters, with A-Z lowercased. Ties are
    broken by smallest ``doc_id``. Only the id and ``text`` columns of the two tables are read.

    Null or empty texts have no terms and never match. Documents with a null id contribute only to
    corpus statistics. Duplicate documents are each counted and returned. Duplicate items are
    searched once, and distinct items sharing an id, including null, are ranked separately.
    Long documents are processed in chunks split at word boundaries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    queries = items.select("item_id", sanitize_text().alias("text")).distinct()
    batches = iter_query_batches(queries, octet_length("text"), lot_bytes)
    results = [
        _search(texts, batch, k).join(batch.drop("text"), "query_no")
        for batch in batches
    ]
    return reduce(DataFrame.union, results).select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class _Scorer:
    """BM25 scorer for one batch of items, holding their term weights and the corpus statistics."""

    query_no: np.ndarray
    weights: Sparse
    n_terms: int
    documents: int
    words: int

    def leaders(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` documents per item within one partition."""
        tiles = list(build_item_tiles(self.weights))
        top_k = TopKBuffer(len(self.query_no), k)
        for docs in _iter_document_tiles(batches):
            impacts = self._impacts(docs)
            doc_ids = docs["doc_id"].to_numpy()
            candidates = []
            for tile in tiles:
                scores = tile.scores(impacts, len(docs))
                item_idx, doc_idx = select_top_k_candidates(
                    scores, np.maximum(top_k.floor[tile.items], 1), k
                )
                candidates.append(
                    [tile.items[item_idx], doc_ids[doc_idx], scores[item_idx, doc_idx]]
                )
            top_k.offer(*np.concatenate(candidates, axis=1))
        item_idx, doc_id, score = top_k.rows
        yield pa.record_batch(
            {"query_no": self.query_no[item_idx], "doc_id": doc_id, "score": score}
        )

    def _impacts(self, docs: pa.RecordBatch) -> Sparse:
        term_ids, offsets = unpack_numbers(docs["terms"], self.n_terms)
        tf = unpack_numbers(docs["tf"], _MAX_OCCURRENCES)[0].astype(np.int64)
        # Use Python integers, since this product can exceed 2^63 in a large corpus.
        relative_length = (
            _B_PERCENT
            * docs["n"].to_numpy().astype(object)
            * self.documents
            // self.words
        )
        length_norm = np.repeat(
            100 - _B_PERCENT + relative_length.astype(np.int64), np.diff(offsets)
        )
        impacts = 10**9 * tf // (1_000 * tf + _K1_TENTHS * length_norm)
        return Sparse(offsets, term_ids, impacts).transposed(self.n_terms)


def _search(texts: DataFrame, query_batch: DataFrame, k: int) -> DataFrame:
    spark = texts.sparkSession
    items = query_batch.select("query_no", "text").toArrow()
    vocabulary, query_tf = _count_item_terms(items["text"].combine_chunks())
    with shared(spark, vocabulary) as vocabulary_bc:
        schema = "n bigint, terms binary, tf binary"
        term_counts = with_computed_columns(
            texts,
            [sanitize_text()],
            schema,
            lambda: partial(_build_postings, vocabulary_bc.value),
            BATCH_BYTES,
        )
        postings = ScratchTable(term_counts.drop("text"))

    n_docs, n_words = postings.rows.agg(count_if(col("n") > 0), F.sum("n")).head()
    doc_freq = count_numbers(postings.rows, "terms", len(vocabulary))
    idf = np.floor(1_000 * np.log((2 * n_docs + 2) / (2 * doc_freq + 1))).astype(
        np.int64
    )
    weights = query_tf._replace(values=query_tf.values * idf[query_tf.columns])
    if (
        np.diff(sizes_to_offsets(weights.values)[weights.bounds]).max(initial=0)
        >> 63 - IMPACT_BITS
    ):
        raise OverflowError(
            "an item has so many terms that its scores may not fit a bigint"
        )

    scorer = _Scorer(
        items["query_no"].to_numpy(), weights, len(vocabulary), n_docs, n_words
    )
    with shared(spark, scorer) as scorer_bc:
        matching_docs = postings.rows.filter("doc_id IS NOT NULL AND length(terms) > 0")
        candidates = matching_docs.mapInArrow(
            lambda batches: scorer_bc.value.leaders(batches, k),
            "query_no bigint, doc_id bigint, score bigint",
        )
        top_k = materialize(rank_top_k(candidates, "doc_id", k))
    postings.discard()
    return top_k


def _count_item_terms(texts: pa.Array) -> tuple[pa.Array, Sparse]:
    """Return the items' vocabulary and their item-by-term frequency matrix."""
    if not len(texts):
        return pa.array([], pa.binary()), Sparse(
            np.zeros(1, int), *np.zeros((2, 0), int)
        )
    batch_terms = [
        words.strings().unique()
        for words in iter_word_batches(texts, LETTERS_AND_DIGITS)
    ]
    vocabulary = pa.concat_arrays(batch_terms).unique()
    return vocabulary, _count_terms(vocabulary, texts)[1]


def _build_postings(vocabulary: pa.Array, texts: pa.Array) -> list:
    lengths, (offsets, term_ids, tf) = _count_terms(vocabulary, texts)
    pack = partial(pack_numbers, counts=np.diff(offsets))
    return [
        lengths,
        pack(term_ids, limit=len(vocabulary)),
        pack(tf, limit=_MAX_OCCURRENCES),
    ]


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> tuple[np.ndarray, Sparse]:
    """Return each text's total term count and its term frequencies over ``vocabulary``."""
    lengths = 0
    n_columns = max(len(vocabulary), 1)
    partial_counts = []
    for words in iter_word_batches(texts, LETTERS_AND_DIGITS):
        lengths = lengths + words.counts()
        term_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
        cells = offsets_to_row_indices(words.bounds) * n_columns + term_ids
        partial_counts.append(np.unique(cells[term_ids >= 0], return_counts=True))
    cells, tf = np.concatenate(partial_counts, axis=1)
    if len(partial_counts) > 1:
        cells, inverse = np.unique(cells, return_inverse=True)
        tf = np.bincount(inverse, tf).astype(np.int64)
    return lengths, Sparse(
        np.searchsorted(cells, n_columns * np.arange(len(texts) + 1)),
        cells % n_columns,
        tf,
    )


def _iter_document_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        posting_counts = np.diff(unpack_numbers(batch["tf"], _MAX_OCCURRENCES)[1])
        sizes = np.maximum(posting_counts, _POSTINGS_PER_TILE // _DOCUMENTS_PER_TILE)
        yield from (
            batch[row_slice] for row_slice in slice_by_size(sizes, _POSTINGS_PER_TILE)
        )
