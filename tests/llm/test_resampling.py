"""Test importance resampling and prefix CRCs against a reference that hashes each n-gram separately."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from rookledger.llm.jobs import importance_sample, read_corpus_table
from rookledger.llm.packed import unpack_numbers
from rookledger.llm.prefix_crc import compute_range_crcs, compute_prefix_crcs
from rookledger.llm.resampling import HashedNgramFeatures, rank_by_importance, resample
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.support import in_order, collect_sorted_rows

RESULT_COLUMNS = "doc_id", "n_features", "weight", "score", "rank"


def reference_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_buckets(text, features):
    words = reference_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + n])) % features.buckets
        for n in range(1, features.max_words + 1)
        for start in range(len(words) - n + 1)
    ]


def reference_ranks(rows, target_rows, features=HashedNgramFeatures(), percent=10):
    doc_buckets = [reference_buckets(text, features) for _, text in rows]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket
        for _, text in target_rows
        for bucket in reference_buckets(text, features)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        x: math.floor(
            1000
            * math.log(
                (target_counts[x] + 1)
                * source_total
                / ((source_counts[x] + 1) * target_total)
            )
        )
        for x in source_counts
    }
    result, eligible = [], []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        weight = sum(log_ratios[x] for x in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        result.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        if len(reference_words(text)) >= 20:
            eligible.append(result[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], 1):
        row[4] = rank
    return in_order(map(tuple, result))


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 40_000])
def test_range_crcs_match_zlib(size):
    data = random.Random(1).randbytes(size)
    rng = np.random.default_rng(2)
    prefix_crcs = compute_prefix_crcs(np.frombuffer(data, np.uint8))
    starts, ends = np.sort(
        np.c_[rng.integers(0, size + 1, (2, 2_000)), [0, size]], axis=0
    )
    expected = [zlib.crc32(data[start:end]) for start, end in zip(starts, ends)]
    assert compute_range_crcs(prefix_crcs, starts, ends).tolist() == expected


@pytest.mark.parametrize(
    "features",
    [HashedNgramFeatures(), HashedNgramFeatures(3, 200), HashedNgramFeatures(2, 2**20)],
)
@pytest.mark.parametrize(
    "texts",
    [
        ["", "One, TWO_three!!4", " ..", "É é x😀\x00y\x7fz", "a", prose(1)],
        [prose(2, 200_000, "fr")],
        ["a b " + "é" * 700_000 + "." * 1_200_000 + "c"],
    ],
    ids=["short", "long", "few words"],
)
def test_ngram_features_match_reference(texts, features):
    n_words, packed = features.extract(pa.array(texts))
    buckets, offsets = unpack_numbers(packed, features.buckets)
    assert n_words.tolist() == [len(reference_words(text)) for text in texts]
    for text, text_buckets in zip(texts, np.split(buckets, offsets[1:-1]), strict=True):
        assert sorted(text_buckets.tolist()) == sorted(
            reference_buckets(text, features)
        )


@pytest.mark.parametrize("percent", [0, 35, 100])
def test_handles_edge_case_rows_and_conflicting_columns(spark, percent):
    rows = [*edge_case_rows(), *((n, prose(n, 10 + n)) for n in range(40))]
    target_rows = [(1, prose(3)), (1, prose(3)), (None, None), (2, "")]
    docs, target_df = (
        with_conflicting_columns(documents(spark, x)) for x in (rows, target_rows)
    )
    ranks_df = rank_by_importance(docs, target_df, HashedNgramFeatures(2), percent)
    assert collect_sorted_rows(ranks_df, *RESULT_COLUMNS) == reference_ranks(
        rows, target_rows, HashedNgramFeatures(2), percent
    )


def test_ties_at_cutoff_yield_exact_sample_size(spark):
    rows = [(n, prose(1, 20)) for n in range(3_000)] + 3_000 * [(7, prose(1, 20))]
    ranks_df = rank_by_importance(
        documents(spark, rows), documents(spark, []), percent=50
    )
    assert collect_sorted_rows(ranks_df, *RESULT_COLUMNS) == reference_ranks(
        rows, [], percent=50
    )


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    rows = [
        (n, prose(n, 60, lang), lang) for n, lang in enumerate(200 * ["en", "de", "fr"])
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *rows[:50], (None, prose(0, 60, "de"), "de")])
    )
    target_df = documents(spark, [(n, prose(-n, 2_000, "de")) for n in range(1, 20)])
    sampled_df = resample(docs, target_df, percent=20)
    assert sampled_df.columns == docs.columns
    ranks_df = rank_by_importance(docs, target_df, percent=20).filter(
        "rank IS NOT NULL"
    )
    assert collect_sorted_rows(
        sampled_df, "doc_id", xxhash64("text")
    ) == collect_sorted_rows(ranks_df, "doc_id", "text_hash")
    assert (
        sampled_df.filter("lang = 'de'").count() > 0.55 * 130
        and sampled_df.count() == 130
    )


def test_resample_returns_only_selected_copies_of_duplicate_row(spark):
    rows = [
        *edge_case_rows(),
        *((n, prose(n, 20)) for n in range(200)),
        *100 * [(7, prose(7, 20))],
    ]
    docs = documents(spark, rows)
    target_df = documents(spark, [])
    ranks = reference_ranks(rows, [], percent=100)
    percent = (
        (min(rank for doc_id, *_, rank in ranks if doc_id == 7) + 50) * 100 // len(rows)
    )
    expected = [
        (doc_id,)
        for doc_id, *_, rank in reference_ranks(rows, [], percent=percent)
        if rank
    ]
    assert 1 < expected.count((7,)) < 101
    assert (
        collect_sorted_rows(resample(docs, target_df, percent=percent), "doc_id")
        == expected
    )


def test_job_writes_ranked_documents(spark, sample_dir, tmp_path):
    ranks_df = importance_sample(spark, sample_dir, output_dir=str(tmp_path / "drawn"))
    docs = read_corpus_table(spark, sample_dir, "documents")
    expected = collect_sorted_rows(
        docs.join(ranks_df.filter("rank IS NOT NULL"), "doc_id", "left_semi")
    )
    assert (
        expected
        and collect_sorted_rows(spark.read.parquet(str(tmp_path / "drawn"))) == expected
    )


def test_empty_corpus_returns_no_rows(spark):
    docs = documents(spark, [])
    target_df = documents(spark, [(1, "a")])
    assert (
        rank_by_importance(docs, target_df).collect()
        == resample(docs, target_df).collect()
        == []
    )
