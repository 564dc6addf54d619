"""Jobs that run each operator on a full corpus table and return a compact report.

The data directory contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text), each as ``<name>.parquet``.
Reports replace long outputs with digests.
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from rookledger.llm import lexical_search, personal_data, resampling, secret_scan
from rookledger.llm.exact_dedup import find_duplicate_groups
from rookledger.llm.language import fit_language_model, identify_languages
from rookledger.llm.markov import fit_randomness_model
from rookledger.llm.packing import pack_pieces
from rookledger.llm.repeated_passages import WINDOW_WORDS, remove_repeated_passages
from rookledger.llm.sentence_pieces import encode_texts
from rookledger.llm.sharding import assign_shards, shard_for_key, write_shards
from rookledger.llm.simhash import (
    MAX_DISTANCE,
    SHINGLE_WORDS,
    find_near_duplicate_groups,
)
from rookledger.llm.token_pieces import tokenize_to_pieces
from rookledger.llm.top_k import top_inner_products
from rookledger.llm.url_filter import apply_url_rules
from rookledger.llm.vocabularies import broadcast_vocabulary
from rookledger.sources.filesystem import without_globbing
from rookledger.sources.scratch import materialize

URL_RULES = """
    VALUES ('allow', 'org', '/'),
           ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'),
           ('block', 'com', '/de/')
    AS rules (verdict, host, path)
"""

SEQUENCE_TOKENS = 4_096
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Per-record overhead in a shard, in addition to the text.
_ID_BYTES = 8


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Report whether each page is allowed or blocked, and which rule matched.

    ``rules_path`` points to a Parquet table (verdict, host, path) that replaces the default rules.
    """
    rules = spark.read.parquet(rules_path) if rules_path else spark.sql(URL_RULES)
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: emails, addresses, cards, phone numbers and accounts."""
    detections = personal_data.find_personal_data(_read_texts(spark, data_dir))
    return _build_span_report(detections, personal_data.BASE_KINDS)


def secret_report(
    spark: SparkSession, data_dir: str, samples_path: str | None = None
) -> DataFrame:
    """Report the credentials and random-looking tokens in each document.

    ``samples_path`` points to a Parquet table (token, is_random) to train on instead of synthetic
    samples.
    """
    docs = _read_texts(spark, data_dir)
    labelled = spark.read.parquet(samples_path) if samples_path else None
    model = fit_randomness_model(labelled or secret_scan.build_labelled_tokens(docs))
    return _build_span_report(
        secret_scan.find_secrets(docs, model), secret_scan.BASE_KINDS
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each piece of each document."""
    return plan_sequences(_read_texts(spark, data_dir), tokenizer_dir)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` inner products for each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    held_out = coalesce(is_held_out(), lit(False)).alias("held_out")
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def repeated_passage_report(
    spark: SparkSession, data_dir: str, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report each document's removed word count and the digest of its remaining text.

    Passages are removed if they already occur in earlier documents.
    """
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window_words)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the document kept for that group."""
    groups = find_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = broadcast_vocabulary(spark, SENTENCEPIECE_MODEL, tokenizer_dir)
    encoded = encode_texts(_read_texts(spark, data_dir), model, verify=True)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    shards: int = 24,
    output_dir: str | None = None,
    weights: list[float] | None = None,
) -> DataFrame:
    """Report each document's shard, slot, size and checksum, and its shard if one more were added.

    The ``law`` column is ``key``: assignment depends on the id and shard count, not on other rows.
    If ``output_dir`` is set, the documents are also written there, one subdirectory per shard.
    ``weights`` overrides ``shards`` with weighted shards; the added shard gets the mean weight.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    weights = weights or [1.0] * shards
    if output_dir:
        write_shards(docs, output_dir, weights)
    content = coalesce(col("text").cast("binary"), lit(b""))
    size = length(content).cast("bigint") + _ID_BYTES
    # Materialize first, because a sort reads its input twice.
    records = materialize(
        docs.select("doc_id", size.alias("size"), crc32(content).alias("crc"))
    )
    return assign_shards(records, weights).select(
        "doc_id",
        "size",
        col("crc").alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), [*weights, fmean(weights)]).alias("grown_shard"),
    )


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    percent: int = resampling.PERCENT,
    max_words: int = 1,
    seed: int = resampling.SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank those sampled on that basis.

    If ``output_dir`` is set, the full sampled documents are also written there as Parquet.
    """
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    features = resampling.HashedNgramFeatures(max_words)
    ranks = resampling.rank_by_importance(docs, target, features, percent, seed=seed)
    if output_dir:
        resampling.select_sampled_rows(docs, ranks).write.parquet(output_dir)
    return ranks.drop("text_hash")


def benchmark_matches(
    spark: SparkSession, data_dir: str, k: int = lexical_search.K
) -> DataFrame:
    """Return the top ``k`` documents per benchmark item as candidates for contamination checks."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return lexical_search.search_documents(_read_texts(spark, data_dir), items, k)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(without_globbing(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set for language identification."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with their CRC-32."""
    vocabulary = broadcast_vocabulary(
        docs.sparkSession, PACKING_VOCABULARY, tokenizer_dir
    )
    pieces = tokenize_to_pieces(
        docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report base span counts by kind, the base spans' digest, and all spans as ``kind:start:end``.

    ``scores`` holds the score of each span, in the same order.
    """
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        detections["spans"]["score"].alias("scores"),
    )
