"""Data skew helpers that separate hot keys from keys whose rows fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit


def find_hot_keys(df: DataFrame, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Return keys with more than ``limit`` rows. A high limit leaves few enough to broadcast."""
    return df.groupBy(*key_cols).count().filter(col("count") > limit).select(*key_cols)


def flag_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add ``_crowded`` (true for ``hot_keys``, else null), broadcasting to avoid a shuffle."""
    flags = broadcast(hot_keys.withColumn("_crowded", lit(True)))
    return df.join(flags, hot_keys.columns, "left").select(*df.columns, "_crowded")


def split_by_hot_keys(
    df: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular rows and rows matching ``hot_keys``. Null keys count as regular."""
    flagged = flag_hot_keys(df, hot_keys)
    regular_df = flagged.filter("_crowded IS NULL")
    hot_df = flagged.filter("_crowded")
    return regular_df.drop("_crowded"), hot_df.drop("_crowded")
