"""Detect and redact labelled text spans. Offsets are in code points and end-exclusive."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from rookledger.llm.texts import sanitize_text, with_computed_columns

SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, score: double, base: boolean>>"
)


class Span(NamedTuple):
    """A detected span. ``base`` spans come from fixed rules and are reported at any score."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


# A prefilter regex that matches every text containing a span, and the function that finds them.
Finder = tuple[str, Callable[[str], Iterable[Span]]]

# Maps a batch of texts to the spans detected in each.
Scan = Callable[[pa.Array], list[list[Span]]]


def search(texts: pa.Array, finders: Iterable[Finder]) -> list[list[Span]]:
    """Return each text's spans in finder order. Only texts matching a prefilter reach Python."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for prefilter, find_spans in finders:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            spans_by_row[row].extend(find_spans(texts[row].as_py()))
    return spans_by_row


def drop_redundant_spans(spans: list[Span]) -> list[Span]:
    """Drop non-base spans that are fully contained in a base span."""
    redundant, max_base_end = set(), 0
    for span in sorted(spans, key=lambda span: (span.start, not span.base)):
        if span.base:
            max_base_end = max(max_base_end, span.end)
        elif span.end <= max_base_end:
            redundant.add(span)
    return [span for span in spans if span not in redundant]


def with_spans(docs: DataFrame, scan: Scan) -> DataFrame:
    """Add a ``spans`` column with the spans that ``scan`` detects in each document."""
    return with_computed_columns(
        docs,
        [sanitize_text()],
        f"spans {SPANS_SCHEMA}",
        lambda: lambda texts: [scan(texts)],
    )


def with_redacted_text(
    docs: DataFrame, scan: Scan, length_column: str | None
) -> DataFrame:
    """Replace each detected span in ``text`` with ``[KIND]``, leaving everything else unchanged.

    Overlapping spans are merged and use the kind of the first. For redacted texts,
    ``length_column`` is updated to the new length in code points.
    """

    def redact_batch(texts: pa.Array) -> list:
        text_spans = zip(texts, scan(texts))
        return [
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in text_spans
            ]
        ]

    packed_df = docs.select(struct("*").alias("row"))
    scanned_df = with_computed_columns(
        packed_df, [sanitize_text("row.text")], "changed string", lambda: redact_batch
    )
    row = col("row").withField("text", coalesce("changed", "row.text"))
    if length_column:
        length = coalesce(F.length("changed"), col("row")[length_column])
        row = row.withField(length_column, length)
    return scanned_df.select(row.alias("row")).select("row.*")


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
