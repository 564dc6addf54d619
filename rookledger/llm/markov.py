"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Each model estimates the probability of a character given the previous one. Where observations are
sparse, it backs off to transitions between character classes (lowercase, uppercase, digit,
symbol), so that words from an unseen language still score as ordinary.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rookledger.llm.arrays import flatten_strings, offsets_to_row_indices
from rookledger.llm.texts import flat_map, sanitize_text

_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
ALPHABET = "".join(_CLASSES)
TOKEN_CHARACTER = f"[{re.escape(ALPHABET)}]"

_ALPHABET_SIZE = len(ALPHABET)
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CLASSES)), [len(chars) for chars in _CLASSES]
)
_BYTE_TO_SYMBOL = np.array([ALPHABET.find(chr(byte)) for byte in range(256)])

# Minimum interpolation weight of the class-level estimate; rarely seen contexts weight it more.
_CLASS_SHARE = 0.3
_FEW_OBSERVATIONS = 50


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random over ordinary, in bits) for each character bigram."""

    ratios: np.ndarray

    def evidence(self, token: str) -> float:
        """Return the token's mean log-likelihood ratio per bigram.

        The token must consist of two or more characters from ``ALPHABET``.
        """
        symbols = _BYTE_TO_SYMBOL[np.frombuffer(token.encode(), np.uint8)]
        return float(self.ratios[symbols[:-1], symbols[1:]].mean())


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both models on rows with a ``token`` and an ``is_random`` label.

    Bigrams are counted on the executors, and at most two 67 x 67 count matrices are collected.
    Rows with nulls and characters outside ``ALPHABET`` are skipped. Raises ``ValueError`` if either
    label has no samples, since the resulting model would silently detect nothing.
    """
    inputs = [sanitize_text("token"), col("is_random").cast("int")]
    labelled = samples.filter(col("is_random").isNotNull())
    partial_counts = flat_map(
        labelled, inputs, "cell bigint, n bigint", lambda: _count_bigrams
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * _ALPHABET_SIZE * _ALPHABET_SIZE)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    if not counts.reshape(2, -1).any(axis=1).all():
        raise ValueError("both random and ordinary samples are needed")
    ordinary_probs, random_probs = map(
        _estimate_transition_probabilities,
        counts.reshape(2, _ALPHABET_SIZE, _ALPHABET_SIZE),
    )
    return RandomnessModel(np.log2(random_probs / ordinary_probs))


def _count_bigrams(tokens: pa.Array, labels: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_strings(tokens)
    symbols = _BYTE_TO_SYMBOL[data]
    token_idx = offsets_to_row_indices(offsets)
    is_valid = (
        (token_idx[:-1] == token_idx[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0)
    )
    cells = (
        labels.to_numpy()[token_idx[1:]] * _ALPHABET_SIZE + symbols[:-1]
    ) * _ALPHABET_SIZE + symbols[1:]
    counts = np.bincount(cells[is_valid])
    return [np.flatnonzero(counts), counts[counts > 0]]


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed transition matrix, P(column character | row character)."""
    one_hot = np.eye(len(_CLASSES))[_SYMBOL_TO_CLASS]
    class_counts = one_hot.T @ counts @ one_hot + 1
    backoff_probs = (
        class_counts / class_counts.sum(axis=1, keepdims=True) / one_hot.sum(axis=0)
    )
    context_counts = counts.sum(axis=1, keepdims=True)
    weight = (1 - _CLASS_SHARE) * context_counts / (context_counts + _FEW_OBSERVATIONS)
    bigram_probs = counts / np.maximum(context_counts, 1)
    return (
        weight * bigram_probs
        + (1 - weight) * backoff_probs[np.ix_(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS)]
    )
