"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

For each shard, the hash of the record's key and the shard number gives an exponentially distributed
score whose rate is the shard's weight. The record goes to the shard with the lowest score
(Schindelhauer and Schomaker, 2005), so shards receive records in proportion to their weights.
Scores do not depend on other shards, so adding, draining or reweighting a shard only moves records
into or out of that shard.

Only built-in functions are used. Choosing a shard takes one hash per record and shard, and no
shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from rookledger.operators.ranking import number_rows
from rookledger.sources.scratch import cleaning_up

# A count of equally weighted shards, or one weight per shard. A zero-weight shard gets no records.
Shards = int | Sequence[float]

_RANDOM_BITS = 52


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the zero-based shard number for a key.

    Keys are hashed as strings, so widening an integer type does not change the assignment. Null is
    treated like any other key.
    """
    weights = [1.0] * shards if isinstance(shards, int) else [float(x) for x in shards]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            random_bits = shiftrightunsigned(
                xxhash64(key_hash, shard), 64 - _RANDOM_BITS
            )
            score = -log((random_bits + 0.5) / 2.0**_RANDOM_BITS) / weight
            return struct(
                when(weight > 0, score).otherwise(math.inf), shard.alias("shard")
            )

        return array_min(transform(lit(weights), score_shard))["shard"]

    # Wrap the hash in a single-element array so it is evaluated once rather than once per shard.
    return transform(array(_hash_key(key)), select_shard)[0]


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based position in that shard.

    Slots are ordered by key hash, which randomises the row order for training and preserves the
    relative order of rows that stay in a shard after resharding. Slots are assigned with a single
    range sort, so neither a whole shard nor a hot key has to pass through one task.

    All rows are kept regardless of their other columns; existing ``shard`` and ``slot`` columns are
    replaced. Rows with the same key, including null, get consecutive slots in one shard in
    arbitrary order. Using a text digest as ``key`` therefore keeps identical texts together.
    """
    keyed_df = df.select(
        shard_for_key(df[key], shards).alias("shard"),
        _hash_key(df[key]).alias("place"),
        df[key].cast("string").alias("key"),
        struct("*").dropFields("shard", "slot").alias("row"),
    )
    numbered_df = number_rows(keyed_df, ["place", "key"], "number", within=["shard"])
    return numbered_df.select("row.*", "shard", (col("number") - 1).alias("slot"))


def write_shards(df: DataFrame, path: str, shards: Shards, key: str = "doc_id") -> None:
    """Write the rows and their slots to a new Parquet directory, partitioned by shard."""
    with cleaning_up():
        sharded_df = assign_shards(df, shards, key).sortWithinPartitions(
            "shard", "slot"
        )
        sharded_df.write.parquet(path, partitionBy="shard")


def find_shard_moves(
    df: DataFrame, old: Shards, new: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move on resharding, with their ``old_shard`` and ``new_shard``."""
    shard_cols = {
        "old_shard": shard_for_key(df[key], old),
        "new_shard": shard_for_key(df[key], new),
    }
    return df.withColumns(shard_cols).filter("old_shard != new_shard")


def _hash_key(key: Column) -> Column:
    return xxhash64(key.cast("string"))
