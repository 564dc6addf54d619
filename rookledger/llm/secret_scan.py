"""Detect credentials in text using three fixed patterns and a token randomness model.

Assignments to names such as ``password``, access key ids and long hexadecimal strings are the base
kinds and are always reported. Any other long token is reported as ``random`` if it is more likely
under the Markov model of random strings than under that of ordinary identifiers. Once the models
are fitted, each text is scanned within its partition, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rookledger.llm.markov import TOKEN_CHARACTER, RandomnessModel
from rookledger.llm.sampling import approx_distinct_per_label, sample_per_label
from rookledger.llm.spans import (
    Span,
    search,
    with_redacted_text,
    with_spans,
    drop_redundant_spans,
)
from rookledger.llm.texts import flat_map, sanitize_text

SAMPLE_DOCUMENTS = 300

# Minimum length for a token to be scored, and minimum evidence (bits per transition) to report it.
MIN_LENGTH = 20
MIN_EVIDENCE = 1.0

# A case-insensitive secret keyword, followed by an assignment operator and optional quotes.
_ASSIGNMENT_PREFIX = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Base kind -> (pattern whose capture group is the secret, minimum secret length).
_BASE_RULES = {
    "assign": (_ASSIGNMENT_PREFIX + "([A-Za-z0-9+/_.=-]+)", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
BASE_KINDS = tuple(_BASE_RULES)
KINDS = (*BASE_KINDS, "random")

# Common credential alphabets: hexadecimal, base32, base36, base62 and two base64 variants.
_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
)

# Words that are common in the names of variables, settings and files.
_COMMON_WORDS = """
    account action add address application array backup base batch buffer build cache callback
    change check child class client close column command component config connection content
    context control count create current data date default delete description directory document
    download element end entry environment error event exception export factory field file filter
    find first format from function get group handler header height history host image import index
    info input instance interface item last length level library limit line list load local log
    main manager map max message method min model module name network new next node number object
    offset open option order output package page parent parse path position process product
    project property provider query queue range read record release remove report request resource
    response result retry row search server service session set setting size source start state
    status storage stream string system table target task template test text thread time timeout
    type update user validate value version view width window with worker write
""".split()
_WORD = r"\b[a-z]{2,19}\b"

_STOCK_DRAWS, _DRAWS_PER_DOCUMENT = 1_000, 20
_SAMPLE_SCHEMA = "token string, is_random boolean"


def build_labelled_tokens(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate training data for ``fit_randomness_model`` when a corpus has no labelled tokens.

    Positive (random) samples are drawn from common credential alphabets, and negative samples are
    identifiers built from common words. Both are included regardless of the corpus. Up to
    ``sample_documents`` distinct texts add identifiers built from their own lowercase ASCII words.
    The output is deterministic for a given set of documents.
    """
    candidates = docs.filter(col("text").rlike(_WORD)).select(
        lit("").alias("label"), "text"
    )
    sampled_docs = sample_per_label(
        candidates,
        dict(approx_distinct_per_label(candidates).collect()),
        sample_documents,
    )
    corpus_samples = flat_map(
        sampled_docs, [sanitize_text()], _SAMPLE_SCHEMA, lambda: _build_corpus_samples
    )
    return docs.sparkSession.createDataFrame(_build_default_samples()).union(
        corpus_samples
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> DataFrame:
    """Add a ``spans`` column of detections in the full ``text``, ordered by start, then ``KINDS``.

    Base spans have a ``score`` of 1; a random token's score rises from 0.5 towards 1 with its
    evidence. An assignment's span includes the name. Null or empty texts have no spans. All rows,
    including duplicates, and all other columns are preserved; an existing ``spans`` is overwritten.
    """
    return with_spans(docs, partial(scan, model=model, min_evidence=min_evidence))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_evidence: float = MIN_EVIDENCE,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each detection with a placeholder like ``[HEX]``, keeping all rows and columns."""
    find_spans = partial(scan, model=model, min_evidence=min_evidence)
    return with_redacted_text(docs, find_spans, length_column)


def scan(
    texts: pa.Array, model: RandomnessModel, min_evidence: float = MIN_EVIDENCE
) -> list[list[Span]]:
    """Return the detected spans for each text in a batch."""
    token_pattern = f"{TOKEN_CHARACTER}{{{MIN_LENGTH},}}"

    def find_random_tokens(text: str) -> Iterator[Span]:
        for match in re.finditer(token_pattern, text):
            if (
                evidence := model.evidence(match[0])
            ) >= min_evidence and _has_varied_characters(match[0]):
                yield Span("random", *match.span(), 1 / (1 + 2**-evidence), False)

    finders = [
        (rule[0], partial(_find_matches, kind, *rule))
        for kind, rule in _BASE_RULES.items()
    ]
    return [
        sorted(
            drop_redundant_spans(spans),
            key=lambda span: (span.start, KINDS.index(span.kind)),
        )
        for spans in search(texts, [*finders, (token_pattern, find_random_tokens)])
    ]


def _build_default_samples() -> pa.Table:
    rng = Random(0)
    negatives = list(_generate_negative_samples(_COMMON_WORDS, _STOCK_DRAWS, rng))
    positives = [
        "".join(rng.choices(alphabet, k=32)) for alphabet in _STOCK_DRAWS * _ALPHABETS
    ]
    labels = [False] * len(negatives) + [True] * len(positives)
    return pa.table({"token": negatives + positives, "is_random": labels})


def _build_corpus_samples(texts: pa.Array) -> list[list]:
    tokens = []
    for text in texts.to_pylist():
        tokens += _generate_negative_samples(
            re.findall(_WORD, text), _DRAWS_PER_DOCUMENT, Random(text)
        )
    return [tokens, [False] * len(tokens)]


def _generate_negative_samples(
    words: Sequence[str], n_draws: int, rng: Random
) -> Iterator[str]:
    for _ in range(n_draws if words else 0):
        yield from _build_identifiers(*rng.choices(words, k=3), rng.randrange(3_000))


def _build_identifiers(a: str, b: str, c: str, number: int) -> list[str]:
    return [
        f"{a}{b}{c}",
        f"{a}{b.title()}{c.title()}",
        f"{a[:3].upper()}{b.title()}{c.title()}{number % 10}",
        f"{a}_{b}_{c}_{number}",
        f"{number}-{number % 13:02}-{a}-{b}",
        f"{a}/{b}/{number}/{c.title()}",
        f"{a}_{b}_{c}".upper(),
    ]


def _find_matches(kind: str, pattern: str, shortest: int, text: str) -> Iterator[Span]:
    for match in re.finditer(pattern, text, re.ASCII):
        if len(match[1]) >= shortest:
            yield Span(kind, *match.span(), 1.0, True)


def _has_varied_characters(token: str) -> bool:
    """Return whether the token has at least 8 distinct characters, including a letter.

    This excludes plain numbers and separators like ``=-=-=-``, which are neither identifiers nor secrets.
    """
    distinct_chars = set(token)
    return len(distinct_chars) >= 8 and any(map(str.isalpha, distinct_chars))
