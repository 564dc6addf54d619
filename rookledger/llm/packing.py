"""Best-fit bin packing of pieces into sequences, in bulk-synchronous passes.

A gap is the free space at the end of a sequence. Each pass handles all pieces and gaps at once:

1. Range-sort both together by descending size, with gaps before pieces of equal size. Open new
   sequences, but only as many as the waiting pieces provably need.
2. A sequential sweep would push gaps onto a stack and pop one per piece: the smallest free gap
   that fits it. The stack height is a prefix sum, so each row computes its own from one offset per
   run of equal rows. Pieces competing for a gap get different heights from their rank in the run,
   and each piece is matched to the preceding gap at its height.
3. Shrink each gap by the pieces placed in it. Defer unmatched pieces to the next pass, along with
   those far smaller than their gap: small pieces are needed last, to fill small gaps.

A gap that fits the largest waiting piece n times is pushed n times, so the number of passes grows
with the logarithm of the capacity rather than with the pieces per sequence: about a dozen for
4,096. No height or sequence has more than a few times ``capacity`` rows. Only run sizes are
collected to the driver, at most ``2 * capacity`` plus one per partition. Every pass is materialized
to shared storage, so losing an executor recomputes only part of one pass.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from rookledger.sources.scratch import ScratchTable, materialize

# Minimum fraction of the offered space a piece must fill. Higher packs tighter but adds passes.
MIN_FILL_RATIO = 0.6

_GAP, _WAITING, _PLACED = 0, 1, 2


def pack_pieces(
    pieces: DataFrame, capacity: int, min_fill_ratio: float = MIN_FILL_RATIO
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    A piece uses ``length`` of a sequence's ``capacity``. Pieces whose length is null, below 1 or
    above the capacity get nulls. Duplicate rows are separate pieces. Other columns are preserved,
    but are shuffled in every pass and should be narrow; existing output columns are overwritten.
    Ties are broken by a hash of the row, so the result does not depend on the partitioning.
    """
    if not 0 <= min_fill_ratio <= 1:
        raise ValueError("snugness must lie between 0 and 1")
    pieces = pieces.drop("sequence_id", "offset")
    has_valid_length = col("length").between(1, capacity)
    unsorted = ScratchTable(
        pieces.select(
            when(has_valid_length, _WAITING).otherwise(_PLACED).alias("kind"),
            when(has_valid_length, col("length")).cast("bigint").alias("size"),
            xxhash64(to_json(struct("*"))).alias("tie"),
            monotonically_increasing_id().alias("position"),
            struct("*").alias("row"),
            lit(None).cast("bigint").alias("sequence_id"),
            lit(None).cast("bigint").alias("offset"),
        )
    )
    passes = [_sort_for_sweep(unsorted.rows)]
    n_sequences = 0
    unsorted.discard()
    while (runs := _Runs(passes[-1], capacity)).waiting.any():
        new_ids = range(n_sequences, n_sequences + runs.sequences_needed())
        matched = _match_pieces_to_gaps(
            _with_stack_heights(passes[-1], runs, new_ids), runs, min_fill_ratio
        )
        passes.append(_sort_for_sweep(_apply_placements(matched, runs)))
        n_sequences = new_ids.stop
    placed = reduce(DataFrame.unionByName, passes).filter(col("kind") == _PLACED)
    return placed.select("row.*", "sequence_id", "offset")


def build_packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack the output of ``tokenize_to_pieces`` into training sequences.

    Returns ``sequence_id, doc_ids, lengths, ids``. Token ids are materialized once and joined back
    at the end, so the packing passes only handle lengths.
    """
    numbered_pieces = materialize(
        pieces.withColumn("piece_no", monotonically_increasing_id())
    )
    placements = pack_pieces(
        numbered_pieces.select("piece_no", "length"), capacity
    ).drop("length")
    members = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    placed = numbered_pieces.select("piece_no", "doc_id", "length", "ids").join(
        placements, "piece_no"
    )
    grouped = placed.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(members.alias("members")).select(
        "sequence_id",
        col("members.doc_id").alias("doc_ids"),
        col("members.length").alias("lengths"),
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


class _Runs:
    """Driver-side summary of each partition's runs of equal-size gaps or waiting pieces, in order."""

    def __init__(self, df: DataFrame, capacity: int):
        active_groups = df.filter(col("kind") != _PLACED).groupBy(
            "part", "size", "kind"
        )
        run_stats = active_groups.agg(
            count("*").alias("n"), F.min("position").alias("first")
        )
        self._table = run_stats.toArrow().sort_by("first")
        self._size, kind, self._n = (
            self._table[x].to_numpy() for x in ("size", "kind", "n")
        )
        self._is_gap = kind == _GAP
        self.capacity = capacity
        self.gaps, self.waiting = counts_by_size = np.zeros((2, capacity + 1), np.int64)
        np.add.at(counts_by_size, (kind, self._size), self._n)
        self.lengths = np.flatnonzero(self.waiting).tolist()

    def sequences_needed(self) -> int:
        """Return a lower bound on the number of new sequences required.

        For every length, the pieces at least that long must fit both by total size and by count.
        """
        excess_volume = (self.waiting - self.gaps) * np.arange(self.capacity + 1)
        lower_bounds = [0, -(-np.cumsum(excess_volume[::-1]).max() // self.capacity)]
        pieces_at_least, gaps_at_least = (
            np.cumsum(n[::-1])[::-1] for n in (self.waiting, self.gaps)
        )
        for length in self.lengths:
            excess_pieces = (
                pieces_at_least[length] - gaps_at_least[length::length].sum()
            )
            lower_bounds.append(-(-excess_pieces // (self.capacity // length)))
        return int(max(lower_bounds))

    def heights(self, initial_height: int) -> pa.Table:
        """Return the runs with their starting stack height (``before``) and per-row ``step``."""
        step = np.where(self._is_gap, np.maximum(1, self._size // self.lengths[-1]), -1)
        start_heights = initial_height + np.cumsum(step * self._n) - step * self._n
        return self._table.append_column("step", [step]).append_column(
            "before", [start_heights]
        )


def _sort_for_sweep(df: DataFrame) -> DataFrame:
    """Sort rows into sweep order, renumber ``position`` to match, and materialize the result."""
    sorted_df = df.orderBy(desc("size"), "kind", "tie", "position")
    index_columns = {
        "part": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(index_columns))


def _with_stack_heights(df: DataFrame, runs: _Runs, new_ids: range) -> DataFrame:
    """Compute the stack ``height`` of each waiting piece and each ``copy`` of an old or new gap."""
    spark = df.sparkSession
    n_copies = runs.capacity // runs.lengths[-1]
    offsets = broadcast(spark.createDataFrame(runs.heights(n_copies * len(new_ids))))
    existing = df.join(offsets, ["part", "size", "kind"]).withColumn(
        "before", expr("before + step * (position - first)")
    )
    new_gaps = spark.range(len(new_ids)).selectExpr(
        f"{_GAP} AS kind",
        f"{runs.capacity}L AS size",
        f"id - {len(new_ids)} AS position",
        f"id + {new_ids.start} AS sequence_id",
        f"{n_copies}L AS step",
        f"id * {n_copies} AS before",
    )
    combined = existing.unionByName(new_gaps, allowMissingColumns=True)
    exploded = combined.withColumn("copy", explode(sequence(lit(1), F.abs("step"))))
    return exploded.withColumn("height", expr(f"before + if(kind = {_GAP}, copy, 0)"))


def _match_pieces_to_gaps(
    stacked: DataFrame, runs: _Runs, min_fill_ratio: float
) -> DataFrame:
    """Assign each piece its gap's ``sequence_id``, if any. Gaps and pieces alternate per height."""
    height_window = Window.partitionBy("height").orderBy("position")
    offered_size = least(lag("size").over(height_window), lit(runs.lengths[-1]))
    matched_id = when(
        col("size") >= min_fill_ratio * offered_size,
        lag("sequence_id").over(height_window),
    )
    return stacked.withColumn(
        "sequence_id", coalesce("sequence_id", matched_id)
    ).filter("copy = 1")


def _apply_placements(matched: DataFrame, runs: _Runs) -> DataFrame:
    """Return placed pieces with their offsets, waiting pieces, and gaps that may still fit one."""
    is_gap = col("kind") == _GAP
    is_unmatched = isnull("sequence_id")
    unmatched_salt = when(is_unmatched, col("position"))
    sequence_window = Window.partitionBy("sequence_id", unmatched_salt).orderBy(
        "position"
    )

    def remaining_capacity(frame_end: int) -> Column:
        signed_size = when(is_gap, col("size")).otherwise(-col("size"))
        return F.sum(signed_size).over(
            sequence_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    updated = matched.select(
        when(is_gap | is_unmatched, col("kind")).otherwise(_PLACED).alias("kind"),
        when(is_gap, remaining_capacity(Window.unboundedFollowing))
        .otherwise(col("size"))
        .alias("size"),
        when(is_gap, col("sequence_id")).otherwise(col("tie")).alias("tie"),
        "position",
        "row",
        "sequence_id",
        (runs.capacity - remaining_capacity(-1)).alias("offset"),
    )
    return updated.filter(~is_gap | (col("size") >= runs.lengths[0]))
