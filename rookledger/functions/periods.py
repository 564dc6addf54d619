"""Column expressions for calendar months, days and ages."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftleft, unix_seconds

# Default as-of timestamp. Jobs never read the system clock, so reruns are deterministic: they
# compute the same ages, archive the same month and log the same timestamp.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

BEFORE_ALL_MONTHS = -(2**31)
AFTER_ALL_MONTHS = 2**31 - 1

_SECONDS_PER_DAY = 86_400


def age(as_of: date) -> Column:
    """Return the age a player reaches in the year of ``as_of``, based on ``birth_year``."""
    return as_of.year - col("birth_year").cast("long")


def year_and_month(date_column: str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date column, for use with ``withColumns``."""
    return {"year": F.year(date_column), "month": F.month(date_column)}


def is_month_of(as_of: date) -> Column:
    """Check whether a row's ``year`` and ``month`` match ``as_of``."""
    return (col("year") == as_of.year) & (col("month") == as_of.month)


def month_number() -> Column:
    """Return the months since January of year 0, so December and January are consecutive."""
    return col("year").cast("long") * 12 + col("month") - 1


def month_sort_key(year: Column, month: Column) -> Column:
    """Build a numeric key that sorts by year and then month, even for months outside 1 to 12.

    Unlike a (year, month) struct, it supports ``max`` in a hash aggregate.
    """
    return shiftleft(year.cast("long"), 32) + (month.cast("long") - BEFORE_ALL_MONTHS)


def utc_day_number(timestamp_column: str) -> Column:
    """Convert a timestamp to UTC days since the Unix epoch, regardless of the session time zone."""
    return floor(unix_seconds(timestamp_column) / _SECONDS_PER_DAY).cast("int")
