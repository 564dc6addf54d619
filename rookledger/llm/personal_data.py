"""Detect personal data (PII) using regex patterns, validators and context-word scoring.

Emails, IPv4 addresses, payment cards and international phone numbers are the base kinds. Their
validated matches are always reported. IBANs, IPv6 addresses, social security numbers and national
phone numbers are reported only if their score reaches a threshold. Each text is scanned within its
partition in linear time, without a shuffle.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rookledger.llm.spans import (
    Span,
    search,
    with_redacted_text,
    with_spans,
    drop_redundant_spans,
)

MIN_SCORE = 0.5

# Context window on each side of a match, and the score boost and penalty for words found in it.
_CONTEXT_CHARS = 48
_SUPPORT, _DOUBT = 0.35, 0.25

# Words suggesting that a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order sample serial sku test version".split()
)

_WORD = re.compile(r"[^\W\d_]+")


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN passes the mod-97 checksum."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _validate_ipv4(match: str) -> str | None:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return (
        match
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        else None
    )


def _validate_ipv6(match: str) -> str | None:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return None
    return match if sum(map(bool, match.split(":"))) >= 3 else None


def _validate_card(match: str) -> str | None:
    digits = _extract_digits(match)
    return match if 13 <= len(digits) <= 19 and passes_luhn(digits) else None


def _validate_phone(match: str) -> str | None:
    return match if 9 <= len(_extract_digits(match)) <= 15 else None


def _validate_iban(match: str) -> str | None:
    """Trim trailing groups until the IBAN is valid, as the pattern may capture following words."""
    while len(iban := match.replace(" ", "")) >= 15:
        if len(iban) <= 34 and passes_mod_97(iban):
            return match
        match = match.rpartition(" ")[0]
    return None


def _validate_ssn(match: str) -> str | None:
    area, group, serial = map(int, match.split("-"))
    return match if 0 < area < 900 and area != 666 and group and serial else None


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``confirm`` returns the valid prefix of a match, or None. ``sign`` is a cheap prefilter pattern
    that matches every text containing a valid match.
    """

    kind: str
    sign: str
    pattern: str
    confirm: Callable[[str], str | None]
    score: float
    supporting: str
    base: bool = False

    def find(self, text: str, min_score: float) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches. Invalid matches are dropped, not retried."""
        for match in regex.finditer(self.pattern, text):
            if validated := self.confirm(match[0]):
                start = match.start()
                end = match.start() + len(validated)
                score = self._in_context(text, start, end)
                if self.base or score >= min_score:
                    yield Span(self.kind, start, end, score, self.base)

    def _in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - _CONTEXT_CHARS) : start]} {text[end : end + _CONTEXT_CHARS]}"
        words = set(_WORD.findall(context.lower()))
        boost = 0 if words.isdisjoint(self.supporting.split()) else _SUPPORT
        penalty = 0 if words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _DOUBT
        return round(min(1.0, self.score + boost - penalty), 2)


def _build_run_pattern(char_class: str) -> str:
    """Build a ``[char_class]+`` pattern that is not retried from the middle of a failed run."""
    return rf"(?:\G|(?<![{char_class}]))[{char_class}]++"


_NETWORK_CONTEXT_WORDS = "address adresse client dirección host ip login server"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)

RECOGNIZERS = (
    Recognizer(
        kind="email",
        sign="@",
        pattern=_build_run_pattern("A-Za-z0-9._%+-")
        + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=str,
        score=0.85,
        supporting="contact correo courriel email kontakt mail",
        base=True,
    ),
    Recognizer(
        kind="ip",
        sign=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=_build_run_pattern("0-9") + r"(?:\.[0-9]++){3}",
        confirm=_validate_ipv4,
        score=0.6,
        supporting=_NETWORK_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="card",
        sign="[0-9](?:[ -]?[0-9]){12}",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirm=_validate_card,
        score=0.65,
        supporting="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        base=True,
    ),
    Recognizer(
        kind="phone",
        sign=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_validate_phone,
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        kind="tel",
        sign=r"[0-9]{2}\)?[ .-][0-9]{2}",
        pattern=r"(?<![\w+.-])\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}(?![\w-]|\.[0-9])",
        confirm=_validate_phone,
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        sign="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=_validate_iban,
        score=0.8,
        supporting="account bank banque compte cuenta iban konto",
    ),
    Recognizer(
        kind="ipv6",
        sign=":[0-9A-Fa-f]{0,4}:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=_validate_ipv6,
        score=0.6,
        supporting=_NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="ssn",
        sign="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_validate_ssn,
        score=0.4,
        supporting="security social ssn taxpayer",
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` column of detections in the full ``text``, ordered by recognizer and start.

    Null or empty texts have no spans. Spans of different kinds may overlap. All rows, including
    duplicates, and all other columns are preserved; an existing ``spans`` column is overwritten.
    """
    return with_spans(docs, partial(scan, min_score=min_score))


def redact_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, length_column: str | None = None
) -> DataFrame:
    """Replace each detection with a placeholder like ``[EMAIL]``, keeping all rows and columns."""
    return with_redacted_text(docs, partial(scan, min_score=min_score), length_column)


def scan(texts: pa.Array, min_score: float = MIN_SCORE) -> list[list[Span]]:
    """Return the detected spans for each text in a batch."""
    finders = [
        (recognizer.sign, partial(recognizer.find, min_score=min_score))
        for recognizer in RECOGNIZERS
    ]
    return [drop_redundant_spans(spans) for spans in search(texts, finders)]
