"""Tests for exact deduplication against a dictionary-based reference implementation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from rookledger.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    find_frequent_digests,
)
from rookledger.llm.jobs import exact_duplicates
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, settings, collect_sorted_rows


def group_by_digest(rows):
    """Group rows by digest, with the row that survives deduplication first in each group."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[hashlib.sha256(b"".join((text or "").encode().split())).digest()].append(
            (doc_id, text)
        )
    return groups


def reference_dedup(rows):
    return in_order(
        (doc_id, group[0][0], len(group), rank == 0, digest)
        for digest, group in group_by_digest(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    )


def skewed_rows():
    rng = random.Random(7)
    texts = ["hot" if n % 3 == 0 else f"t{rng.randrange(700)}" for n in range(3_000)]
    spaced_texts = [rng.choice(["", " ", "\n\t"]).join(text) for text in texts]
    return [
        *enumerate(spaced_texts),
        *edge_case_rows(),
        *50 * [(None, "é  é"), (7, "éé")],
        (8, "é\u00a0é"),
    ]


@pytest.mark.parametrize("counters", [1, 5, 4_096])
def test_frequent_and_rare_groups_match_reference(spark, counters):
    rows = skewed_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_rows(
        find_duplicate_groups(docs_df, counters)
    ) == reference_dedup(rows)
    deduped_df = drop_exact_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == in_order(
        group[0] for group in group_by_digest(rows).values()
    )


def test_merged_summaries_include_all_heavy_hitters(spark):
    rng = random.Random(8)
    values = [
        b"%d" % (n % 9 if n % 9 < 4 else rng.randrange(9, 10**6)) for n in range(9_000)
    ]
    digests_df = spark.createDataFrame(
        [(value,) for value in sorted(values)], "digest binary"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        candidates = {
            digest for (digest,) in find_frequent_digests(digests_df, 9).collect()
        }
    heavy_hitters = {value for value, count in Counter(values).items() if count > 900}
    assert (
        len(heavy_hitters) == 4 and heavy_hitters <= candidates and len(candidates) <= 9
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        find_duplicate_groups(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        (*row, digest.hex())
        for *row, digest in reference_dedup(read_sample_texts(sample_dir))
    ]
    assert collect_sorted_rows(exact_duplicates(spark, sample_dir)) == expected
