"""Test secret detection and redaction. All credentials here are fake."""

import base64
import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rookledger.llm.jobs import read_corpus_table, secret_report
from rookledger.llm.markov import ALPHABET, RandomnessModel, fit_randomness_model
from rookledger.llm.secret_scan import (
    find_secrets,
    build_labelled_tokens,
    redact_secrets,
    scan,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, collect_sorted_rows

NEUTRAL_MODEL = RandomnessModel(np.zeros((len(ALPHABET), len(ALPHABET))))

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

FRAGMENTS = "Token toKen paſſwd API_KEY secret = : ' \" AKIA 0123456789 abcdef ABCDEFGH x 😀".split()

IDENTIFIERS = """
    getUserAccountBalanceById AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_PER_HOST
    usr/local/lib/python3/site-packages donaudampfschifffahrtsgesellschaft 2024-05-17-nightly-backup
    org/wiki/Quick_brown_fox_jumps 98765432109876543210 =-=-=-=-=-=-=-=-=-=-=-=-
""".split()


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"]), max_size=30).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in scan(pa.array([text]), NEUTRAL_MODEL)[0]
    ] == reference_spans(text)


@pytest.mark.parametrize("corpus", ["sample", "russian", "empty"])
def test_flags_unseen_random_tokens_but_not_identifiers(spark, sample_dir, corpus):
    corpora = {
        "sample": read_corpus_table(spark, sample_dir, "documents"),
        "russian": documents(spark, [(1, "здесь нет латинских слов"), (2, None)]),
        "empty": documents(spark, []),
    }
    model = fit_randomness_model(build_labelled_tokens(corpora[corpus]))
    rng = random.Random(2)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    tokens = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(250)
    ]
    assert np.mean([bool(spans) for spans in scan(pa.array(tokens), model)]) >= 0.99
    assert not any(scan(pa.array(IDENTIFIERS), model))


def test_model_learns_randomness_from_labels(spark):
    rows = [
        ("abababab", True),
        ("cdcdcdcd", False),
        (None, True),
        ("é", False),
        ("cdcd", None),
    ]
    model = fit_randomness_model(
        spark.createDataFrame(50 * rows, "token string, is_random boolean")
    )
    assert model.evidence("babab") > 2 and model.evidence("dcdcd") < -2


def test_evidence_matches_reference_markov_log_likelihood_ratio(spark):
    samples_df = build_labelled_tokens(documents(spark, edge_case_rows()))
    char_classes = ascii_lowercase, ascii_uppercase, digits, "+/_=-"
    class_by_symbol = {
        symbol: members for members in char_classes for symbol in members
    }
    bigram_counts = {label: Counter() for label in (False, True)}
    for token, label in samples_df.collect():
        bigram_counts[label].update(pairwise(token))

    def transition_prob(a, b, counts):
        context_count = sum(counts[a, y] for y in ALPHABET)
        class_counts = {
            c: 1 + sum(counts[x, y] for x in class_by_symbol[a] for y in c)
            for c in char_classes
        }
        backoff_prob = (
            class_counts[class_by_symbol[b]]
            / sum(class_counts.values())
            / len(class_by_symbol[b])
        )
        bigram_weight = 0.7 * context_count / (context_count + 50)
        return (
            bigram_weight * counts[a, b] / max(context_count, 1)
            + (1 - bigram_weight) * backoff_prob
        )

    model = fit_randomness_model(samples_df)
    for token in [*IDENTIFIERS, "q8Zr2LxV0bNw7KfT4yHc9Pd3", "+="]:
        ratios = [
            transition_prob(*x, bigram_counts[True])
            / transition_prob(*x, bigram_counts[False])
            for x in pairwise(token)
        ]
        assert model.evidence(token) == pytest.approx(
            sum(map(math.log2, ratios)) / len(ratios)
        )


def test_job_trains_on_labelled_table_and_requires_both_labels(spark, tmp_path):
    token = "abcdefgh" * 3
    documents(spark, [(1, token)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = 50 * [(token, True), (token[::-1], False)]
    samples_df = spark.createDataFrame(rows, "token string, is_random boolean")
    samples_df.write.parquet(path := str(tmp_path / "samples"))
    assert collect_sorted_rows(secret_report(spark, str(tmp_path), path), "spans") == [
        ("random:0:24",)
    ]
    with pytest.raises(ValueError, match="both"):
        fit_randomness_model(samples_df.filter("is_random"))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text_with_secrets = (
        "é" * 100_000 + " password: hunter22 and q8Zr2LxV0bNw7KfT4yHc9Pd3."
    )
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (1, text_with_secrets)])
    )
    model = fit_randomness_model(build_labelled_tokens(docs))
    spans_df = find_secrets(docs, model).selectExpr("doc_id", "inline(spans)")
    assert collect_sorted_rows(spans_df, "doc_id", "kind", "start", "end") == [
        (1, "assign", 100_001, 100_019),
        (1, "random", 100_024, 100_048),
    ]
    redacted_row = (1, "é" * 100_000 + " [ASSIGN] and [RANDOM].")
    assert collect_sorted_rows(
        redact_secrets(docs, model), "doc_id", "text"
    ) == in_order([*edge_case_rows(), redacted_row])


def test_empty_corpus_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_secrets(docs, fit_randomness_model(build_labelled_tokens(docs))).collect()
        == []
    )


def test_report_matches_reference_regexes_without_flagging_prose(spark, sample_dir):
    report = {row.doc_id: row for row in secret_report(spark, sample_dir).collect()}
    for doc_id, text in read_sample_texts(sample_dir):
        spans, row = reference_spans(text), report.pop(doc_id)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans == serialized_spans
    assert not report
