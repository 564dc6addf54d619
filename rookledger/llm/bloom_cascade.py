"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level stores the member keys. The second stores the first level's false positives within
the universe, the third stores the members that pass the second, and so on until a level has no
false positives (Larisch et al., 2017). A key is a member if it passes an odd number of levels.
Results are exact only for keys in the universe.

The first level is sized to produce about as many false positives as there are members. The
cascade therefore uses about ``1.44 * log2(universe / members) + 8`` bits per member, and a
1,000 times larger universe adds 14 bits per member. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    exists,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    split,
    when,
    xxhash64,
)

from rookledger.sources.scratch import ScratchTable

# The cascade is embedded in the plan of every task that uses it. This fits about 5 million keys.
MAX_BITS = 2**27

# Levels after the first use this many hashes (k), for a false positive rate of 1 in 2 ** k.
_DEEP_LEVEL_NUM_HASHES = 5


@dataclass(frozen=True)
class BloomFilter:
    """A single cascade level. ``depth`` seeds the hash functions so they differ between levels."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    def passes(self, key: Column) -> Column:
        """Check whether all bits the key hashes to are set."""
        positions = _bit_positions(key, self.depth, self.hashes, len(self.words))

        def all_bits_set(words: Column) -> Column:
            return reduce(
                and_,
                (getbit(words[_word_index(x)], _bit_offset(x)) == 1 for x in positions),
            )

        # Bind the array to a lambda variable so it appears in the plan once, not once per hash.
        word_array = split(lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        return exists(array(word_array), all_bits_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternately store member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is a member. Return false for null keys."""
        is_member = when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bits: int = MAX_BITS
) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both inputs have a string column ``key``; duplicates are allowed and nulls are ignored. The
    universe is counted and then filtered, so only keys that pass the first level are shuffled.
    Raises ``ValueError`` before collecting a level that would make the cascade exceed ``max_bits``.
    """
    members, universe = (df.select("key").dropna() for df in (members, universe))
    num_keys = members.distinct().count()
    if not num_keys:
        return BloomCascade(())
    num_hashes = max(1, round(math.log2(1 + universe.count() / num_keys)))
    levels = [_build_bloom_filter(members, num_keys, 0, num_hashes, max_bits)]

    positives = universe.filter(levels[0].passes(col("key"))).withColumn(
        "listed", lit(False)
    )
    labelled_keys = positives.unionByName(members.withColumn("listed", lit(True)))
    scratch_table = ScratchTable(
        labelled_keys.groupBy("key").agg(F.max("listed").alias("listed"))
    )
    candidates = scratch_table.rows
    while num_keys := (
        false_positives := candidates.filter(col("listed") == (len(levels) % 2 == 0))
    ).count():
        remaining_bits = max_bits - 64 * sum(len(level.words) for level in levels)
        levels.append(
            _build_bloom_filter(
                false_positives,
                num_keys,
                len(levels),
                _DEEP_LEVEL_NUM_HASHES,
                remaining_bits,
            )
        )
        candidates = candidates.filter(levels[-1].passes(col("key")))
    scratch_table.discard()
    return BloomCascade(tuple(levels))


def _build_bloom_filter(
    keys: DataFrame, num_keys: int, depth: int, num_hashes: int, max_bits: int
) -> BloomFilter:
    """Build a Bloom filter for ``num_keys`` distinct keys, sized so about half its bits are set."""
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
    if 64 * num_words > max_bits:
        raise ValueError(
            f"level {depth} needs {64 * num_words} bits, and {max_bits} are left"
        )
    positions = explode(
        array(*_bit_positions(col("key"), depth, num_hashes, num_words))
    ).alias("bit")
    mask = call_function("shiftleft", lit(1).cast("bigint"), _bit_offset(col("bit")))
    words_by_index = dict(
        keys.select(positions)
        .groupBy(_word_index(col("bit")))
        .agg(bit_or(mask))
        .collect()
    )
    return BloomFilter(
        depth, num_hashes, tuple(words_by_index.get(i, 0) for i in range(num_words))
    )


def _bit_positions(
    key: Column, depth: int, num_hashes: int, num_words: int
) -> list[Column]:
    seeds = range(64 * depth, 64 * depth + num_hashes)
    return [pmod(xxhash64(lit(seed), key), lit(64 * num_words)) for seed in seeds]


def _word_index(position: Column) -> Column:
    return shiftright(position, 6).cast("int")


def _bit_offset(position: Column) -> Column:
    return position.bitwiseAND(63).cast("int")
