"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookledger.llm.jobs import personal_data_report
from rookledger.llm.personal_data import find_personal_data, redact_personal_data, scan
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, collect_sorted_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(x - 9 * (x > 9) for x in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def scan_text(text):
    return [
        (span.kind, text[span.start : span.end], span.score)
        for span in scan(pa.array([text]))[0]
    ]


FRAGMENTS = (
    "a @ b.c _ . - + ( ) 1 25 256 0.0. 4111 1111 4111111111111111 +4930 😀 é".split()
)


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"]), max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in scan(pa.array([text]))[0] if span.base
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("a@b.c_d@e.f", [("email", "a@b.c", 0.85), ("email", "_d@e.f", 0.85)]),
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111", 0.65)]),
        ("Visa 4111111111111111", [("card", "4111111111111111", 1.0)]),
        ("order 4111111111111111", [("card", "4111111111111111", 0.4)]),
        ("Visa 4111111111111112", []),
        ("7 4111111111111111", []),
        ("999.1.2.3.4", []),
        ("GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)]),
        ("IBAN BE68 5390 0754 7034 THEN", [("iban", "BE68 5390 0754 7034", 1.0)]),
        ("GB83 WEST 1234 5698 7654 32", []),
        ("123-45-6789", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789", 0.75)]),
        ("SSN: 666-45-6789", []),
        ("(030) 555-0100", []),
        ("call (030) 555-0100.", [("tel", "(030) 555-0100", 0.65)]),
        ("call +1 (030) 555-0100", [("phone", "+1 (030) 555-0100", 0.95)]),
        ("at 2001:db8::8a2e:370 by 10:30:15", [("ipv6", "2001:db8::8a2e:370", 0.6)]),
    ],
)
def test_validates_matches_and_adjusts_scores_by_context(text, wanted):
    assert scan_text(text) == wanted


def test_long_runs_are_not_rescanned():
    start = time.thread_time()
    assert (
        scan_text(
            "a" * 500_000 + " @ " + "1" * 500_000 + " 1.2.3 " + "0" * 9_000 + ".1.2.3"
        )
        != []
    )
    assert time.thread_time() - start < 10


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [*edge_case_rows(), (1, "😀" * 200_000 + " ada@example.org")]
    result_df = find_personal_data(with_conflicting_columns(documents(spark, rows)))
    assert result_df.count() == len(rows)
    spans_df = result_df.selectExpr("doc_id", "inline(spans)")
    assert collect_sorted_rows(spans_df, "doc_id", "kind", "start", "end") == [
        (1, "email", 200_001, 200_016)
    ]
    assert find_personal_data(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (1, "é a@1.2.3.4 or 10.0.0.1.")])
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == in_order(
        [*edge_case_rows(), (1, "é [EMAIL] or [IP].")]
    )


def test_report_matches_reference_patterns(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_texts(sample_dir):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    report_df = personal_data_report(spark, sample_dir)
    assert collect_sorted_rows(report_df.drop("scores")) == sorted(expected)
    assert "Exchange" not in get_physical_plan(report_df)


def test_report_includes_context_adjusted_span_scores(spark, tmp_path):
    # These addresses are synthetic test data.
    rows = [
        (1, "server 192.0.2.1"),
        (2, "192.0.2.1"),
        (3, "192.0.2.1 a@example.org"),
        (4, None),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = collect_sorted_rows(
        personal_data_report(spark, str(tmp_path)), "doc_id", "spans", "scores"
    )
    (boosted_score,), (base_score,), (_, penalized_score), null_text_scores = (
        scores for _, _, scores in report
    )
    assert boosted_score > base_score > penalized_score and null_text_scores == []
    assert report[2][1] == "email:10:23,ip:0:9"
