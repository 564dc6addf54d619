"""Bloom pre-filtering to isolate a few candidate rows without shuffling the rest.

The keys to check are stored in a Bloom filter, which has a bounded size and is broadcast. It has no
false negatives, but its false positive rate grows with the number of keys, so candidates must still
go through an exact check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Gives a false positive rate of about 0.5% with a million keys.
_BLOOM_FILTER_WORDS = 2**19


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row. Nulls compare equal."""
    return df.groupBy(*key).count().filter("count > 1").select(*key)


def find_missing_keys(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the distinct keys of ``df`` not in ``existing_keys``, whose columns are the join key."""
    key = existing_keys.columns
    return df.select(*key).distinct().join(existing_keys.distinct(), key, "left_anti")


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a filter for ``split_by_bloom_filters`` from all ``keys``, including those with nulls."""
    word_index, mask = _bloom_position(keys.columns)
    return keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def split_by_bloom_filters(
    df: DataFrame,
    *filters: tuple[Sequence[str], DataFrame],
    also: Column | bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate rows and remaining rows.

    Each item in ``filters`` pairs key columns with the Bloom filter to probe, which must be built
    from keys with the same column order and types. A row is a candidate if any filter might contain
    its key, or if ``also`` is true.
    """
    flagged = df.withColumn("_suspect", lit(also).eqNullSafe(True))
    for columns, bloom_filter in filters:
        word_index, mask = _bloom_position(columns)
        joined = flagged.join(
            broadcast(bloom_filter), word_index == col("_word"), "left"
        )
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        flagged = joined.select(
            *df.columns, (col("_suspect") | might_contain).alias("_suspect")
        )
    return flagged.filter("_suspect").drop("_suspect"), flagged.filter(
        "NOT _suspect"
    ).drop("_suspect")


def _bloom_position(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index in the filter and the mask of its two bits in that word."""
    key_hash = xxhash64(*columns)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), _bits(key_hash, offset, 64).cast("int")
        )
        for offset in (0, 6)
    )
    return _bits(key_hash, 12, _BLOOM_FILTER_WORDS), first_bit.bitwiseOR(second_bit)


def _bits(key_hash: Column, offset: int, num_values: int) -> Column:
    return shiftright(key_hash, offset).bitwiseAND(num_values - 1)
