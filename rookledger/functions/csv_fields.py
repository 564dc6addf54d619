"""Strict CSV line parsing.

Spark's CSV reader tolerates malformed quoting and parses ``2310.0`` as a null integer.
Ingestion must reject the former and accept the latter, so this module splits lines and casts
fields with built-in string functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, StructType

from rookledger.schemas import DATE, ID, INT, STRING

# A field is either fully quoted, with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers prevent backtracking, which could overflow the stack on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'

_TYPE_PATTERNS = {
    ID: r"[+-]?[0-9]+",
    INT: r"[+-]?[0-9]+(?:\.[0-9]+)?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Values a regex alone can validate: numbers too short to overflow and dates valid in every year.
_FAST_PATH_PATTERNS = {
    ID: "[0-9]{1,18}+",
    INT: r"[0-9]{1,9}+(?:\.[0-9]++)?",
    DATE: "[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
    STRING: _FIELD_PATTERN,
}


def build_fast_path_pattern(schema: StructType) -> str:
    """Build a regex that matches most valid lines for the schema and never an invalid one."""
    return (
        r"\A"
        + ",".join(f"(?:{_FAST_PATH_PATTERNS[field.dataType]})?" for field in schema)
        + r"\r?\z"
    )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing carriage return left by CRLF line endings."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is empty, malformed or out of range.

    Ids, numbers and dates may have surrounding spaces. Fractional parts are truncated.
    """
    if data_type == STRING:
        return when(text != "", text)
    truncated = substring_index(text, ".", 1) if data_type == INT else text
    return when(
        text.rlike(rf"\A *{_TYPE_PATTERNS[data_type]} *\z"),
        truncated.try_cast(data_type.simpleString()),
    )
