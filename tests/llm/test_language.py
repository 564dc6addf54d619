"""Tests for language identification on held-out documents and synthetic languages."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from rookledger.llm.jobs import is_held_out, language_report, read_corpus_table
from rookledger.llm.language import (
    LanguageModel,
    build_codebook,
    drop_ambiguous,
    fit_language_model,
    identify_languages,
)
from rookledger.llm.sampling import sample_per_label
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import in_order, read_rows, collect_sorted_rows

LABELLED = [
    (n, prose(n, 80, lang), lang) for n, lang in enumerate(20 * list(SYLLABLES))
]


def reference_ngrams(text):
    """Return per-bucket counts and the n-gram total, which includes n-grams overrunning the end."""
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    ngrams = Counter(
        normalized[start : start + n]
        for n in (2, 3, 4)
        for start in range(len(normalized) - n + 1)
    )
    buckets = np.zeros(2**17)
    for ngram, count in ngrams.items():
        buckets[int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 15] += count
    return buckets, 3 * len(normalized)


def reference_model(rows):
    """Train a reference model one text and one bit at a time, and return its predict function."""
    languages = sorted({lang for *_, lang in rows})
    codewords = dict(zip(languages, build_codebook(len(languages)).tolist()))
    counts = {
        label: sum(reference_ngrams(text)[0] for _, text, lang in rows if lang == label)
        for label in codewords
    }
    frequencies = {lang: n / n.sum() for lang, n in counts.items()}
    classifiers = []
    for bit in range(len(codewords[languages[0]])):
        positives, negatives = (
            [frequencies[label] for label in languages if codewords[label][bit] == sign]
            for sign in (1, -1)
        )
        log_odds = np.log(
            (np.mean(positives, axis=0) + 0.02 / 2**17)
            / (np.mean(negatives, axis=0) + 0.02 / 2**17)
        )
        low = max(x @ log_odds for x in negatives)
        high = min(x @ log_odds for x in positives)
        classifiers.append((log_odds != 0) * (2 * log_odds - low - high) / (high - low))

    def predict_bits(text):
        buckets, num_ngrams = reference_ngrams(text)
        return [
            math.tanh(2 * (weights @ buckets) / (num_ngrams + 10))
            for weights in classifiers
        ]

    correct_counts = {lang: np.ones(len(classifiers)) for lang in languages}
    for _, text, lang in rows:
        correct_counts[lang] += np.multiply(predict_bits(text), codewords[lang]) > 0

    def predict(text):
        bit_scores, losses = predict_bits(text), []
        for lang in languages:
            bit_losses = [
                math.exp(-a * b) - math.exp(-1)
                for a, b in zip(bit_scores, codewords[lang])
            ]
            losses.append((np.average(bit_losses, weights=correct_counts[lang]), lang))
        (best_loss, lang), (second_loss, _) = sorted(losses)[:2]
        return lang, pytest.approx(1 - best_loss / second_loss, abs=1e-4)

    return predict


def test_predictions_match_reference_model(spark):
    texts = [
        prose(n, 40, "de") + ", 7: " + prose(n, 3 * n, "es").upper() for n in range(20)
    ]
    texts += [
        "é",
        prose(1, 30_000, "fr") + " " + prose(2, 25_000),
        "a" + "-" * 200_000 + "ün",
    ]
    model = fit_language_model(documents(spark, LABELLED))
    predict = reference_model(LABELLED)
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    expected = [(doc_id, *predict(text)) for doc_id, text in enumerate(texts)]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score") == expected
    )


def test_training_ignores_null_and_duplicate_texts(spark):
    docs_df = documents(spark, LABELLED)
    noise_rows = [(None, "de"), ("12 + 3", "fr"), (LABELLED[1][1], "de"), ("", "xx")]
    noisy_df = docs_df
    for text, lang in noise_rows:
        noisy_df = noisy_df.union(
            spark.range(200_000).select("id", lit(text), lit(lang))
        )
    clean_model = fit_language_model(docs_df)
    noisy_model = fit_language_model(noisy_df)
    assert noisy_model.languages == clean_model.languages == tuple(sorted(SYLLABLES))
    assert np.array_equal(noisy_model.weights, clean_model.weights)


@pytest.mark.parametrize("n", [4, 5, 12, 60])
def test_decoding_corrects_bit_errors(n):
    codebook = build_codebook(n)
    min_distance = min(
        (a != b).sum() for i, a in enumerate(codebook) for b in codebook[:i]
    )
    assert min_distance >= 4
    corrupted = codebook.astype(float)
    corrupted[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        tuple(map(str, range(n))), codebook, None, np.ones(codebook.shape)
    )
    assert list(model.decode(corrupted)[0]) == list(range(n))


def test_decoding_downweights_unreliable_bits_per_language():
    codebook = np.array([[1, 1], [-1, -1]])
    bits = np.array([[0.8, -0.9]])
    uniform = np.ones((2, 2))
    weighted = np.array([[9.0, 1], [1, 1]])
    models = [
        LanguageModel(("a", "b"), codebook, None, weights)
        for weights in (uniform, weighted)
    ]
    assert [model.decode(bits)[0][0] for model in models] == [1, 0]


def test_held_out_documents_are_identified(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    report = language_report(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in report
    )
    assert all(0 <= row.score <= 1 for row in report)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in report]) <= 0.005


def test_held_out_labels_do_not_leak(spark, sample_dir, tmp_path):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(language_report(spark, tmp_path)) == collect_sorted_rows(
        language_report(spark, sample_dir)
    )


def test_distinguishes_many_languages_with_shared_alphabet(spark):
    rng = random.Random(6)
    syllables = [
        ["".join(rng.choices("aeiknrst", k=3)) for _ in range(15)] for _ in range(14)
    ]

    def generate_text(language):
        return " ".join(
            "".join(rng.choices(syllables[language], k=2)) for _ in range(40)
        )

    rows = [(n, generate_text(n % 14), f"l{n % 14}") for n in range(560)]
    model = fit_language_model(documents(spark, rows[:420]), sample_per_language=25)
    predictions, _ = model.predict(pa.array([row[1] for row in rows[420:]]))
    assert np.mean(predictions == [row[2] for row in rows[420:]]) >= 0.98


def test_mixed_language_text_is_ambiguous_and_scored_independently_of_batch(spark):
    model = fit_language_model(documents(spark, LABELLED))
    mixed_texts = [
        prose(1, n, "de") + " " + prose(2, 400 - n, "fr") for n in range(401)
    ]
    predictions, scores = model.predict(pa.array(mixed_texts))
    assert (predictions[0], predictions[-1]) == ("fr", "de") and min(
        scores[0], scores[-1]
    ) > 0.9
    assert scores.min() < 0.05 and 120 < scores.argmin() < 280
    assert model.predict(pa.array(mixed_texts[200:201]))[1] == pytest.approx(
        scores[200]
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (1, "12 + 3 = ?", "fr"), (2, None, "de")])
    )
    model = fit_language_model(
        docs_df.union(with_conflicting_columns(documents(spark, LABELLED)))
    )
    predictions_df = identify_languages(docs_df, model)
    expected_undetermined = [
        (doc_id, 0.0, True) for doc_id in (None, 1, 2, 900, 901, 902)
    ]
    assert (
        collect_sorted_rows(
            predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "ambiguous"
        )
        == expected_undetermined
    )
    filtered_df = drop_ambiguous(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    unambiguous_df = filtered_df.filter("doc_id IS NULL OR doc_id NOT IN (904, 905)")
    assert collect_sorted_rows(unambiguous_df, "doc_id") == in_order(
        [(doc_id,) for doc_id in (None, -1, 903, 906, 906, 906)]
    )


@pytest.mark.parametrize(
    ("rows", "wanted"), [([], ("und", 0.0)), (LABELLED[:1], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, wanted):
    model = fit_language_model(documents(spark, rows))
    predictions_df = identify_languages(documents(spark, [(1, "abc")]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [wanted]
    assert identify_languages(documents(spark, []), model).collect() == []
    filtered_df = drop_ambiguous(
        documents(spark, [(1, "abc"), (2, "123"), (3, None)]), model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,)]


def test_sample_is_capped_per_label_and_keeps_rare_labels(spark):
    labelled_df = spark.range(50_003).selectExpr(
        "if(id < 3, 'rare', 'hot') AS label", "id"
    )
    sample_df = sample_per_label(labelled_df, {"rare": 3, "hot": 50_000}, 100)
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [
        ("hot", 100),
        ("rare", 3),
    ]
