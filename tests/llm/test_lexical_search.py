"""Tests for ranked search on dense tiles against brute-force scoring with Python integers."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from rookledger.llm.impact_tiles import (
    Sparse,
    select_top_k_candidates,
    build_item_tiles,
)
from rookledger.llm.lexical_search import search_documents
from rookledger.llm.turns import iter_query_batches
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.llm.test_resampling import reference_words
from tests.support import in_order, collect_sorted_rows


def reference_search(rows, items, k):
    docs = [(doc_id, Counter(reference_words(text))) for doc_id, text in rows]
    num_docs = sum(bool(tf) for _, tf in docs)
    num_words = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)

    def bm25_score(query_terms, tf):
        length_norm = 75 + 25 * tf.total() * num_docs // num_words
        return sum(
            query_terms[term]
            * math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for term in query_terms.keys() & tf.keys()
        )

    results = []
    for item_id, text in set(items):
        query_terms = Counter(reference_words(text))
        top_k = sorted(
            (-bm25_score(query_terms, tf), doc_id)
            for doc_id, tf in docs
            if tf and doc_id is not None
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return in_order(results)


def search(spark, rows, items, k, **options):
    queries_df = with_conflicting_columns(documents(spark, items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    return collect_sorted_rows(
        search_documents(
            with_conflicting_columns(documents(spark, rows)), queries_df, k, **options
        )
    )


def to_sparse(matrix):
    row, column = np.nonzero(matrix)
    return Sparse(
        np.searchsorted(row, np.arange(len(matrix) + 1)), column, matrix[row, column]
    )


def test_scores_are_exact_beyond_double_precision():
    rng = np.random.default_rng(1)
    weights = rng.integers(0, 2**32, (70, 1_300)) * (rng.random((70, 1_300)) < 0.9)
    weights[3], weights[4] = 0, 2**24 - 1
    impacts = rng.integers(2**20 - 9, 2**20, (1_300, 11))
    scores = np.concatenate(
        [
            tile.scores(to_sparse(impacts), 11)
            for tile in build_item_tiles(to_sparse(weights))
        ]
    )
    assert scores.max() > 2**60
    assert scores.tolist() == (weights.astype(object) @ impacts.astype(object)).tolist()


def test_top_k_candidates_include_all_ties_at_cutoff():
    scores = np.array([[5, 9, 5, 1, 5], [7, 7, 8, 9, 0]])
    assert [
        indices.tolist()
        for indices in select_top_k_candidates(scores, np.array([1, 9]), 2)
    ] == [
        [0, 0, 0, 0, 1],
        [0, 1, 2, 4, 3],
    ]


def test_breaks_ties_consistently_across_tiles_tasks_and_batches(spark):
    doc_ids = random.Random(2).sample(range(-10_000, 10_000), 5_000)
    rows = [
        (doc_id, prose(0 if doc_id % 3 == 0 else doc_id % 700, 12))
        for doc_id in doc_ids
    ]
    items = [
        (n, f"{prose(n, 5)} {prose(n + 1, 2).upper()}, {prose(n, 1)}")
        for n in range(100)
    ]
    assert search(spark, rows, items, 9, lot_bytes=6_000) == reference_search(
        rows, items, 9
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    items = [*edge_case_rows(), (1, "unheard of"), (2, "İß " * 300_000)]
    assert search(spark, edge_case_rows(), items, 4) == reference_search(
        edge_case_rows(), items, 4
    )


def test_term_in_nearly_all_documents_has_zero_weight(spark):
    rows = [(n, "common" if n else "common rare") for n in range(600)]
    results = search(spark, rows, [(1, "common"), (2, "rare common")], 20)
    assert [row[:3] for row in results] == [(2, 1, 0)]


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a")]),
        ([(1, "a")], [(1, "?")]),
    ],
)
def test_empty_documents_or_queries_return_no_results(spark, rows, items):
    assert search(spark, rows, items, 5) == []


def test_batches_contain_each_query_once_and_respect_size_limit(spark):
    queries_df = spark.range(0, 300, numPartitions=7).selectExpr(
        "id", "if(id = 9, 9936, 36) AS size"
    )
    batches = [
        batch_df.collect()
        for batch_df in iter_query_batches(queries_df, col("size"), 4_000)
    ]
    assert sorted(row.id for batch in batches for row in batch) == list(range(300))
    assert len({row.query_no for batch in batches for row in batch}) == 300
    assert max(map(len, batches)) == 40
