"""Test top-k search on a bit-sliced index against a full sort of all inner products."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from rookledger.llm.bit_slices import BitSlicedIndex, build_bit_slices
from rookledger.llm.jobs import nearest_vectors
from rookledger.llm.top_k import build_index, search_index, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, read_rows, collect_sorted_rows


def reference_top_k(rows, every, k):
    quantized = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    for query_id, query in sorted({row for row in quantized if row[0] % every == 0}):
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def search(spark, rows, every, k, **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    return collect_sorted_rows(
        top_inner_products(
            vectors_df, vectors_df.filter(f"vec_id % {every} = 0"), k, **options
        )
    )


@pytest.mark.parametrize("largest", [0, 1, 200, 2**29])
@pytest.mark.parametrize(("rows", "width"), [(1, 1), (64, 4), (300, 7)])
def test_index_top_k_matches_stable_sort(rows, width, largest):
    vectors = np.random.default_rng(4).integers(-largest, largest + 1, (rows, width))
    ids, scores = np.arange(rows), vectors @ vectors.T
    expected = [
        (query_id, vec_id, scores[query_id, vec_id])
        for query_id in ids
        for vec_id in [
            n for n in np.argsort(-scores[query_id], kind="stable") if n != query_id
        ][:5]
    ]
    index = BitSlicedIndex(ids, build_bit_slices(vectors))
    assert sorted(zip(*index.top(ids, vectors, 5))) == sorted(expected)


def test_handles_ties_and_duplicate_vectors_across_blocks(spark):
    rng = random.Random(5)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 256 if vec_id % 3 else 0.01 for _ in range(6)])
        for vec_id in range(-200, 400)
    ]
    assert search(spark, rows, 2, 7, block_components=600) == list(
        reference_top_k(rows, 2, 7)
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [2.0, 1.0, 9.0]),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 1.0])]
    assert search(spark, rows, 2, 5) == list(reference_top_k(valid_rows, 2, 5))


@pytest.mark.parametrize(
    ("rows", "k"),
    [
        ([(0, [1.0, 0.0]), (1, [2e7, 0.0]), (2, [0.5, 0.0]), (50, [0.0, 2e7])], 5),
        (
            [(0, [1.0, 0.0]), (1, [-1e30, 0.0]), (2, [0.5, 1e200]), (3, [0.25, -1e30])],
            2,
        ),
        ([(0, [1e30, 1e30, 1.0]), (1, [2.0, -2.0, 3.0]), (2, [-9.0, 9.0, 4.0])], 2),
    ],
)
def test_supports_finite_vectors_of_any_magnitude(spark, rows, k):
    assert search(spark, rows, 50, k) == list(reference_top_k(rows, 50, k))


def test_raises_when_top_score_overflows_bigint(spark):
    with pytest.raises(SparkRuntimeException, match="query 0 exceeds"):
        search(spark, [(0, [1.0]), (1, [1e30])], 2, 5)


def test_materialized_index_is_reused_across_query_batches(spark):
    rng = random.Random(6)
    rows = [(vec_id, [rng.uniform(-1, 1) for _ in range(8)]) for vec_id in range(400)]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index_df = build_index(vectors_df, block_components=200)
    result_df = search_index(
        index_df, vectors_df.filter("vec_id % 2 = 0"), 3, lot_bytes=20 * 128
    )
    assert collect_sorted_rows(result_df) == list(reference_top_k(rows, 2, 3))
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 10
    assert "Arrow" not in get_physical_plan(index_df) and index_df.count() >= 16


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 2, 5) == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    result_df = nearest_vectors(spark, sample_dir)
    assert collect_sorted_rows(result_df) == list(reference_top_k(rows, 50, 5))
    assert not re.search("Broadcast|Cartesian", get_physical_plan(result_df))
