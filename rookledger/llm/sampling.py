"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from rookledger.operators.ranking import top_per_group

_HASH_RANGE = 2**48

# Oversampling margin, so that even very small samples do not fall short by chance.
_OVERSAMPLE_ROWS = 32


def approx_distinct_per_label(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct rows per ``label`` using fixed-size sketches."""
    return df.groupBy("label").agg(approx_count_distinct(xxhash64(*df.columns)))


def sample_per_label(
    df: DataFrame, label_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct rows per ``label``, selected by a hash of the whole row.

    ``label_counts`` comes from ``approx_distinct_per_label``. It is used to prefilter the scan to
    about twice the required rows, so the shuffle size does not grow with the table.
    """
    if not label_counts:
        return df.limit(0)
    thresholds = [
        min(_HASH_RANGE, _HASH_RANGE * (2 * limit + _OVERSAMPLE_ROWS) // count)
        for count in label_counts.values()
    ]
    threshold = map_from_arrays(lit(list(label_counts)), lit(thresholds))[col("label")]
    hashed = df.withColumn("lot", pmod(xxhash64(*df.columns), lit(_HASH_RANGE)))
    candidates = hashed.filter(col("lot") < threshold).distinct()
    return top_per_group(candidates, ["label"], [col("lot")], limit).drop("lot")
