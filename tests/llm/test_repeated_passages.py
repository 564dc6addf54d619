"""Tests for repeated passage removal against a brute-force sliding window comparison."""

import hashlib
import random
import re

import pytest

from rookledger.llm.jobs import repeated_passage_report
from rookledger.llm.repeated_passages import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, settings, collect_sorted_rows

RESULT_COLUMNS = "doc_id", "n_words", "n_removed", "kept_text"


def reference_passage_dedup(rows, window_size):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}

    def iter_windows(doc_id, words):
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        return (
            (start, b" ".join(words[start : start + window_size])) for start in starts
        )

    for doc_id, words in tokenized_docs:
        for _, window in iter_windows(doc_id, words):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            start
            for start, window in iter_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text.decode()


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_every_difference_is_covered(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_fifty_word_threshold_holds_for_all_alignments(spark):
    rows, expected = [], []
    for offset_a in range(31):
        for offset_b in range(31):
            for length in (49, 50):
                doc_id = len(rows)
                passage = make_numbered_words(f"p{len(rows)}_", length)
                rows.append(
                    (
                        doc_id,
                        f"{make_numbered_words(f'a{doc_id}_', offset_a)} {passage} end",
                    )
                )
                rows.append(
                    (
                        doc_id + 1,
                        f"{make_numbered_words(f'b{doc_id}_', offset_b)}\n{passage}",
                    )
                )
                expected += [
                    (doc_id, []),
                    (doc_id + 1, [[offset_b, offset_b + 50]] if length == 50 else []),
                ]
    assert (
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "removed"
        )
        == expected
    )


@pytest.mark.parametrize("size", [1, 9, 50])
def test_texts_with_shared_passages_match_reference(spark, size):
    rng, sources = random.Random(size), [prose(n, 150).split() for n in range(4)]
    sources += [["a"] * 150, ["a", "b", "A"] * 50]

    def sample_passage():
        start = rng.randrange(100)
        return " ".join(rng.choice(sources)[start : start + rng.randint(1, 90)])

    rows = [
        (rng.randrange(150), "\t".join(sample_passage() for _ in range(3)))
        for _ in range(200)
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), size)
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == in_order(
        reference_passage_dedup(rows, size)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [*edge_case_rows(), (999, prose(908)), (1_000, prose(903, 150_000)[-2_000:])]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == in_order(
        reference_passage_dedup(rows, 50)
    )
    assert deduped_df.columns == [
        "doc_id",
        "n_words",
        "n_removed",
        "removed",
        "kept_text",
    ]
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_short_row_does_not_inherit_anchors_from_long_row_with_same_id(spark):
    rows = [(1, prose(1)), (2, prose(1)), (2, None), (2, "a few words"), (3, prose(3))]
    deduped_df = remove_repeated_passages(documents(spark, rows, partitions=5))
    assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == in_order(
        reference_passage_dedup(rows, 50)
    )


def test_skewed_doc_id_is_aggregated_per_text_hash(spark):
    rows = [
        (n if n % 3 else 100, f"{prose(n, 60)} {prose(n % 7, 60)}") for n in range(300)
    ]
    rows += 20 * [(100, prose(0))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = remove_repeated_passages(documents(spark, rows))
        assert collect_sorted_rows(deduped_df, *RESULT_COLUMNS) == in_order(
            reference_passage_dedup(rows, 50)
        )
    assert re.search(
        r"Keys \[2\]: \[doc_id#\w+, text_hash#\w+\]\n.*collect_list",
        get_physical_plan(deduped_df),
    )


def test_report_matches_reference_and_shuffles_texts_once(spark, sample_dir):
    expected = [
        (*row, hashlib.sha256(kept_text.encode()).hexdigest())
        for *row, kept_text in reference_passage_dedup(
            read_sample_texts(sample_dir), 50
        )
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        report_df = repeated_passage_report(spark, sample_dir)
        assert collect_sorted_rows(report_df) == sorted(expected)
    assert (
        get_physical_plan(report_df).partition("Initial Plan")[0].count("Scan parquet")
        <= 3
    )
    assert "ReusedExchange" in get_physical_plan(report_df)
