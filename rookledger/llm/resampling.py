"""Select documents that resemble a target dataset by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's gain is the log ratio of its relative frequency in
the target to that in the corpus, and a document's weight is its mean gain. Taking the top weights
after adding Gumbel noise samples without replacement. All values are fixed-point integers in
thousandths, so sums are exact.

Each text is scanned once for its prefix CRCs, and each n-gram's CRC is derived from two of them.
The buckets are materialized, at two bytes per n-gram by default, and reused for both the counts and
the weights. Only counts and sampled rows are shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from rookledger.llm.arrays import sizes_to_offsets, offsets_to_row_indices
from rookledger.llm.packed import (
    count_numbers,
    smallest_dtype,
    pack_numbers,
    unpack_numbers,
)
from rookledger.llm.prefix_crc import compute_range_crcs, compute_prefix_crcs
from rookledger.llm.texts import sanitize_text, with_computed_columns
from rookledger.llm.words import LETTERS_AND_DIGITS, BATCH_BYTES, iter_word_batches
from rookledger.operators.keyed import first_per_key, skew_join
from rookledger.operators.ranking import number_rows
from rookledger.sources.scratch import ScratchTable, materialize

PERCENT = 10
MIN_WORDS = 20
SEED = 2024

# Capped because the gains are sent to every task, at eight bytes per bucket.
MAX_BUCKETS = 2**22

_FIXED_POINT_SCALE = 1_000


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Feature extractor that hashes all n-grams of 1 to ``max_words`` words into buckets by CRC-32.

    Words consist of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    its words joined by single spaces, and every occurrence is counted.
    """

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"runs need a word, and 1 to {MAX_BUCKETS} buckets")

    def of(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words`` and the packed ``buckets`` of each text's n-grams."""
        schema = "n_words bigint, buckets binary"
        return with_computed_columns(
            docs, [sanitize_text()], schema, lambda: self.extract, BATCH_BYTES
        )

    def extract(self, texts: pa.Array) -> list:
        """Return the word counts and packed n-gram buckets for one batch of texts."""
        n_words, bucket_chunks, counts = 0, [], []
        for words in iter_word_batches(texts, LETTERS_AND_DIGITS, self.max_words - 1):
            n_words = n_words + words.counts()
            prefix_crcs = compute_prefix_crcs(words.data)
            for length in range(1, self.max_words + 1):
                n_ngrams, starts, ends = words.runs(length)
                buckets = compute_range_crcs(prefix_crcs, starts, ends) % np.uint32(
                    self.buckets
                )
                bucket_chunks.append(buckets.astype(smallest_dtype(self.buckets)))
                counts.append(n_ngrams)
        buckets = np.concatenate(bucket_chunks)
        if len(texts) > 1 and len(bucket_chunks) > 1:
            text_indices = np.concatenate(
                [
                    offsets_to_row_indices(sizes_to_offsets(n_ngrams))
                    for n_ngrams in counts
                ]
            )
            buckets = buckets[np.argsort(text_indices, kind="stable")]
        return [n_words, pack_numbers(buckets, sum(counts), self.buckets)]


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``doc_id, text_hash, n_features, weight, score`` per row, plus ``rank`` if sampled.

    Among rows with at least ``min_words`` words, the top ``percent`` by score are sampled, rounded
    down. Ties are broken by ascending id, nulls last, and then by ``text_hash``. The noise depends
    only on ``seed`` and the id, with a null id treated as an empty string.

    Only ``text`` is read from both inputs, plus ``doc_id`` from the corpus. Null or empty texts have
    no features and weight 0. Duplicate rows are counted and ranked separately. An empty target is
    treated as uniform over the buckets. Long texts are scanned in chunks split at word boundaries.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    featurized = features.of(docs.select("doc_id", "text", _text_hash()))
    corpus = ScratchTable(featurized.drop("text"))
    count_buckets = partial(count_numbers, column="buckets", limit=features.buckets)
    gains = compute_bucket_log_ratios(
        count_buckets(corpus.rows), count_buckets(features.of(target.select("text")))
    )

    schema = "n_features bigint, weight bigint"
    compute_weights = partial(_mean_log_ratios, gains)
    weighted = with_computed_columns(
        corpus.rows, [col("buckets")], schema, lambda: compute_weights
    )
    score = col("weight") + _gumbel_noise(seed)
    scored = materialize(weighted.drop("buckets").withColumn("score", score))
    corpus.discard()
    return _with_ranks(scored, col("n_words") >= min_words, percent).drop("n_words")


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all columns unchanged."""
    return select_sampled_rows(docs, rank_by_importance(docs, target, **options))


def select_sampled_rows(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the full ``docs`` row for each ``rank_by_importance`` row with a non-null rank.

    Rows with the same id and text are interchangeable: one of them is returned once for each that
    was sampled. Unsampled rows are filtered out by the first join.
    """
    join_key = partial(concat_ws, ":", "doc_id")
    keyed_docs = docs.select(
        join_key(_text_hash()).alias("identity"), struct("*").alias("row")
    )
    sampled_keys = ranks.filter("rank IS NOT NULL").select(
        join_key("text_hash").alias("identity")
    )
    matched = skew_join(keyed_docs, sampled_keys.distinct(), ["identity"], "left_semi")
    deduplicated = first_per_key(matched, ["identity"], ["identity"])
    return skew_join(sampled_keys, deduplicated, ["identity"]).select("row.*")


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log ratio in thousandths, with add-one smoothing."""
    corpus_smoothed = corpus_counts + 1
    target_smoothed = target_counts + 1
    ratios = (
        target_smoothed
        * float(corpus_smoothed.sum())
        / (corpus_smoothed * float(target_smoothed.sum()))
    )
    return np.floor(_FIXED_POINT_SCALE * np.log(ratios)).astype(np.int64)


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _mean_log_ratios(gains: np.ndarray, packed: pa.Array) -> list[np.ndarray]:
    buckets, offsets = unpack_numbers(packed, len(gains))
    counts = np.diff(offsets)
    totals = np.zeros(len(packed), np.int64)
    totals[counts > 0] = np.add.reduceat(gains[buckets], offsets[:-1][counts > 0])
    return [counts, totals // np.maximum(counts, 1)]


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))


def _with_ranks(scored: DataFrame, is_eligible: Column, percent: int) -> DataFrame:
    """Add ``rank``, sorting only the rows at or above a cutoff taken from the score histogram.

    Scores are logarithms of 64-bit counts in thousandths, so the histogram has under 120,000 rows.
    """
    histogram = scored.filter(is_eligible).groupBy("score").count().toArrow()
    scores, counts = (
        column.to_numpy() for column in histogram.sort_by([("score", "descending")])
    )
    sample_size = int(counts.sum()) * percent // 100
    if not sample_size:
        return scored.withColumn("rank", lit(None).cast("bigint"))
    meets_cutoff = is_eligible & (
        col("score") >= int(scores[np.searchsorted(counts.cumsum(), sample_size)])
    )
    sort_keys = [desc("score"), asc_nulls_last("doc_id"), "text_hash"]
    ranked = number_rows(scored.filter(meets_cutoff), sort_keys, "rank")
    sampled = ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
    return sampled.unionByName(scored.filter(~meets_cutoff), allowMissingColumns=True)
