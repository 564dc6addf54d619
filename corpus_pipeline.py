"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of name. Every stage handles empty
input, null ids and duplicate rows; see the operator docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from rookledger.llm.exact_dedup import drop_exact_duplicates
from rookledger.llm.jobs import is_held_out, plan_sequences, read_corpus_table
from rookledger.llm.language import drop_ambiguous, fit_language_model
from rookledger.llm.markov import fit_randomness_model
from rookledger.llm.secret_scan import build_labelled_tokens, redact_secrets
from rookledger.llm.simhash import drop_near_duplicates
from rookledger.sources.scratch import ScratchTable, cleaning_up, releasing_shuffles


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on the ``lang`` labels. Without labels, any text with a letter is kept.
    """
    return drop_ambiguous(docs, fit_language_model(docs.filter(~is_held_out())))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash cluster, linking at Hamming distance 4 or less."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(
        docs,
        fit_randomness_model(build_labelled_tokens(docs)),
        length_column=length_column,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4,096 tokens."""
    return plan_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back. Once it
    is written, the stage's intermediate data and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        with cleaning_up() as scope, releasing_shuffles(spark):
            previous, checkpoint = checkpoint, scope.keep(
                ScratchTable(stage(spark, docs, sf_dir))
            )
        if previous:
            previous.discard()
        docs = checkpoint.rows
    return docs
