"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two groups and has a naive
Bayes classifier over hashed byte n-grams. A text is assigned the codeword with the lowest loss
against its predicted bits, weighting each bit by its training reliability for that language
(Escalera, Pujol and Radeva, 2008). If the runner-up is nearly as close, the text is ambiguous.

Training uses a bounded sample. Prediction reads each full text within its partition, with no
shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from rookledger.llm.arrays import to_binary_array, sizes_to_offsets, flatten_strings
from rookledger.llm.sampling import approx_distinct_per_label, sample_per_label
from rookledger.llm.texts import (
    BatchFunction,
    flat_map,
    sanitize_text,
    with_computed_columns,
)
from rookledger.sources.scratch import ScratchTable

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_000
MIN_SCORE = 0.05

# At this limit, the counts use 128 MB during fitting and the model uses 40 MB.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_HASH_BITS = 17
# An extra zero-weight bucket collects n-grams that would extend past the end of a text.
_NUM_BUCKETS = 2**_HASH_BITS
_SMOOTHING = 0.02
# Pseudo-count of neutral n-grams added when averaging a text's log odds.
_PRIOR_NGRAM_COUNT = 10
# Small enough for the n-grams to stay in the CPU cache across the per-bit classifiers.
_CHUNK_BYTES = 2**16

_LETTER = r"\pL"
_SPACE = ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on error-correcting output codes.

    ``codewords`` (+1 or -1) and ``reliability`` have one row per language, ``weights`` one per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's output for each text, from -1 to 1."""
        sums = np.zeros((len(texts), len(self.weights)))
        ngram_counts = _PRIOR_NGRAM_COUNT
        for ngrams, offsets in _iter_ngram_batches(texts):
            ngram_counts = ngram_counts + len(ngrams) * np.diff(offsets)[:, None]
            for bit, weights in enumerate(self.weights):
                log_odds = sum(weights.take(buckets) for buckets in ngrams)
                sums[:, bit] += np.add.reduceat(log_odds, offsets[:-1])
        return np.tanh(2 * sums / ngram_counts)

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest codeword index and a score from 0 (tie) to 1 (perfect match)."""
        if len(self.languages) == 1:
            return np.zeros(len(bits), int), np.ones(len(bits))
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        loss = np.zeros((len(bits), len(self.languages)))
        for bit, outputs in enumerate(bits.T):
            margins = np.outer(outputs, self.codewords[:, bit])
            loss += bit_weights[:, bit] * (np.exp(-margins) - np.exp(-1))
        best_loss, second_loss = np.sort(loss, axis=1)[:, :2].T
        return loss.argmin(axis=1), np.clip(1 - best_loss / second_loss, 0, 1)

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted language and score of each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            nearest, scores[has_letter] = self.decode(
                self.bits(texts.filter(has_letter))
            )
            labels[has_letter] = np.array(self.languages, object)[nearest]
        return [labels, scores]


def fit_language_model(
    labelled_docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``sample_per_language`` rows per language.

    Rows with a null language or no letters are skipped, so a label with only such rows is left out
    of the model. Duplicate texts within a language count once. Raises ``ValueError`` if there are
    more than ``MAX_LANGUAGES`` distinct labels.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    examples = valid_docs.select(col("lang").cast("string").alias("label"), "text")
    label_counts = dict(approx_distinct_per_label(examples).take(MAX_LANGUAGES + 1))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(label_counts))
    codewords = build_codebook(len(label_counts))
    model = LanguageModel(
        languages, codewords, np.zeros((0, 0)), np.ones(codewords.shape)
    )
    if len(languages) < 2:
        return model

    sample = ScratchTable(sample_per_label(examples, label_counts, sample_per_language))
    inputs = [sanitize_text(), array_position(lit(list(languages)), col("label")) - 1]

    def aggregate_counts(count_fn: BatchFunction, n_columns: int) -> np.ndarray:
        partial_sums = flat_map(
            sample.rows, inputs, "cell int, n bigint", lambda: count_fn, 2**20
        )
        sums = partial_sums.groupBy("cell").agg(F.sum("n").cast("float"))
        cells, counts = (column.to_numpy() for column in sums.toArrow().columns)
        matrix = np.zeros((len(languages), n_columns), np.float32)
        matrix.flat[cells] = counts
        return matrix

    model = replace(
        model,
        weights=_fit_classifiers(
            aggregate_counts(_count_ngrams, _NUM_BUCKETS + 1), codewords
        ),
    )
    correct_counts = aggregate_counts(
        partial(_count_correct_bits, model), codewords.shape[1]
    )
    sample.discard()
    return replace(model, reliability=correct_counts + 1.0)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    Only ``text`` is read. The prediction is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ambiguous means ``und`` or a score below
    ``min_score``. Ties are broken by language name. All rows, including duplicates, and all other
    columns are preserved; existing columns named like the three outputs are overwritten. Long
    texts are processed in 64 KB chunks and need little more memory than one copy of the text.
    """
    schema = "lang_pred string, score double"
    predictions = with_computed_columns(
        docs, [sanitize_text()], schema, lambda: model.predict, _CHUNK_BYTES
    )
    is_ambiguous = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    return predictions.withColumn("ambiguous", is_ambiguous)


def drop_ambiguous(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows whose language is ambiguous and return the rest unchanged.

    A model with no languages cannot judge ambiguity, so every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    packed = docs.select(struct("*").alias("row"), "text")
    return (
        identify_languages(packed, model, min_score)
        .filter("NOT ambiguous")
        .select("row.*")
    )


def build_codebook(n_classes: int) -> np.ndarray:
    """Build an exhaustive code for up to five classes, or pick the best of 100 random codes."""
    if n_classes <= 5:
        splits = np.arange(1, 2 ** max(n_classes - 1, 0))
        return 2 * (splits >> np.arange(n_classes)[:, None] & 1) - 1
    balanced_splits = np.repeat(
        np.resize([1, -1], (n_classes, 1)), math.ceil(10 * math.log2(n_classes)), axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max(),
    )


def _fit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit n-gram log odds per bit, scaled so each side's closest language averages +1 or -1."""
    freqs = counts[:, :_NUM_BUCKETS]
    freqs /= np.maximum(freqs.sum(axis=1, keepdims=True), 1)
    weights = np.zeros((codewords.shape[1], _NUM_BUCKETS + 1), np.float32)
    for bit, is_set in enumerate(codewords.T > 0):
        pos_probs, neg_probs = (
            freqs[mask].mean(axis=0) + _SMOOTHING / _NUM_BUCKETS
            for mask in (is_set, ~is_set)
        )
        log_odds = np.log(pos_probs / neg_probs)
        mean_log_odds = freqs @ log_odds
        neg_max = mean_log_odds[~is_set].max()
        pos_min = mean_log_odds[is_set].min()
        # N-grams unseen in training keep zero weight so that they do not bias the classifier.
        centred = np.where(log_odds == 0, 0, log_odds - (neg_max + pos_min) / 2)
        weights[bit, :_NUM_BUCKETS] = centred / max((pos_min - neg_max) / 2, 0.01)
    return weights


def _count_ngrams(texts: pa.Array, language: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = []
    for ngrams, offsets in _iter_ngram_batches(texts):
        row_starts = np.repeat(
            language.to_numpy() * (_NUM_BUCKETS + 1), np.diff(offsets)
        )
        cells = np.concatenate(
            [row_starts + buckets for buckets in ngrams], dtype=np.int32
        )
        partial_counts.append(np.unique(cells, return_counts=True))
    return tuple(np.concatenate(partial_counts, axis=1))


def _count_correct_bits(
    model: LanguageModel, texts: pa.Array, language: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    language = language.to_numpy()
    text_idx, bit_idx = np.nonzero(model.bits(texts) * model.codewords[language] > 0)
    return np.unique(
        language[text_idx] * model.codewords.shape[1] + bit_idx, return_counts=True
    )


def _iter_ngram_batches(
    texts: pa.Array,
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield hashed n-grams and offsets for a batch of short texts, or per chunk of a long text."""
    data, _ = flatten_strings(texts)
    if len(texts) > 1 or len(data) <= _CHUNK_BYTES:
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        normalized, offsets = _normalize_separators(*flatten_strings(padded))
        yield _hash_ngrams(normalized, offsets), offsets
        return
    chunk_starts = np.arange(0, len(data), _CHUNK_BYTES)
    while (is_continuation_byte := data[chunk_starts] >> 6 == 2).any():
        chunk_starts -= is_continuation_byte
    chunks = to_binary_array(data, np.r_[chunk_starts, len(data)]).view(pa.string())
    tail = space = np.array([_SPACE], np.uint8)
    for i in range(len(chunks)):
        joined = np.r_[tail, flatten_strings(pc.utf8_lower(chunks[i : i + 1]))[0]]
        normalized, offsets = _normalize_separators(joined, np.array([0, len(joined)]))
        # N-grams starting in the last bytes cross the chunk boundary, so defer them to the next one.
        n_complete = max(0, len(normalized) - max(_NGRAM_ORDERS) + 1)
        if n_complete:
            yield [
                buckets[:n_complete] for buckets in _hash_ngrams(normalized, offsets)
            ], np.array([0, n_complete])
        tail = normalized[n_complete:]
    normalized, offsets = _normalize_separators(
        np.r_[tail, space], np.array([0, len(tail) + 1])
    )
    yield _hash_ngrams(normalized, offsets), offsets


def _normalize_separators(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of non-letter ASCII characters into a single space."""
    data = _LETTER_OR_SPACE.take(data)
    keep_mask = np.r_[True, (data[1:] != _SPACE) | (data[:-1] != _SPACE)]
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], sizes_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def _hash_ngrams(normalized: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket of the n-gram starting at each byte, as one array per n-gram order."""
    data = np.r_[normalized, np.zeros(3, np.uint8)]
    byte_windows = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
    ngrams = []
    for order in _NGRAM_ORDERS:
        ngram_values = byte_windows & np.uint32(256**order - 1)
        buckets = (
            ngram_values * np.uint32(0x9E3779B1) >> np.uint32(32 - _HASH_BITS)
        ).astype(np.intp)
        for bytes_from_end in range(1, order):
            buckets[np.maximum(offsets[1:] - bytes_from_end, offsets[:-1])] = (
                _NUM_BUCKETS
            )
        ngrams.append(buckets)
    return ngrams
