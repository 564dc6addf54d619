"""Distributed row numbering and ranking that avoid sorting a whole group in one task.

A plain ``row_number`` over all players, or over one month's list, shuffles every row of the group
to a single task. These operators produce the same results with the work evenly distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from rookledger.operators.crowds import find_hot_keys, flag_hot_keys
from rookledger.sources.scratch import materialize

# Maximum number of rows with the same rating to rank in a single task.
TIE_SKEW_THRESHOLD = 100_000

# Larger ties are split into buckets of 2 ** _CELL_BITS consecutive ids.
_CELL_BITS = 16


def leaderboard_order(metric_col: str = "rating") -> list[Column]:
    """Return the leaderboard sort order: descending, nulls last, ties broken by lowest id."""
    return [desc_nulls_last(metric_col), asc("player_id")]


def count_preceding(
    count_col: str, within: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the exclusive running total of ``count_col`` in a histogram (one row per value)."""
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count_col).over(window) - col(count_col)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group.

    Spark pushes the limit below the shuffle, so each task emits at most ``limit`` rows per group.
    Above ``spark.sql.optimizer.windowGroupLimitThreshold`` that optimization does not apply, so an
    extra step first limits each group per input partition.
    """

    def apply_limit(df: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return (
            df.withColumn("_place", row_number)
            .filter(col("_place") <= limit)
            .drop("_place")
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = apply_limit(
            df.withColumn("_task", spark_partition_id()), *group_cols, "_task"
        ).drop("_task")
    return apply_limit(df, *group_cols)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, each row's 1-based position in its group, like ``row_number``.

    A single range-partitioned sort spreads each group across tasks according to its size. The
    input partition id is the last sort key, so even large sets of identical rows are split.
    """
    ordered = (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*within, *order_by, "_source")
        .drop("_source")
    )
    return number_sorted_runs(ordered, spark_partition_id(), output_col, within)


def number_sorted_runs(
    df: DataFrame, run_id: Column, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number pre-sorted rows. Each group must consist of contiguous runs ordered by ``run_id``.

    A row's number is its position in its run plus the sizes of the group's earlier runs. The rows
    are materialized so that sizes and positions stay consistent even if tasks are retried.
    """
    indexed = materialize(
        df.withColumns(
            {
                "_group": struct(lit(True).alias("_any"), *within),
                "_run": run_id,
                "_slot": monotonically_increasing_id(),
            }
        )
    )
    run_stats = indexed.groupBy("_group", "_run").agg(
        count("*").alias("size"), F.min("_slot").alias("first_slot")
    )
    offset = count_preceding("size", ["_group"], ["_run"]) + 1 - col("first_slot")
    # Materialize the offsets so Spark knows they are small before it reshuffles rows for the join.
    offsets = materialize(run_stats.select("_group", "_run", offset.alias("_shift")))
    joined = indexed.join(offsets, ["_group", "_run"])
    return joined.select(*df.columns, (col("_slot") + col("_shift")).alias(output_col))


def rank_by_rating(
    df: DataFrame,
    output_col: str = "rank",
    within: Sequence[str] = (),
    then: Sequence[str] = (),
) -> DataFrame:
    """Add each row's rank by rating within its group as an int column."""
    ranked = number_rows(df, [*leaderboard_order(), *then], output_col, within)
    return ranked.withColumn(output_col, col(output_col).cast("int"))


def rank_by_counting(
    df: DataFrame, within: Sequence[str], ordinary_tie: int = TIE_SKEW_THRESHOLD
) -> DataFrame:
    """Add the same ``rank`` as ``rank_by_rating`` without materializing, for use in views.

    A rank is the count of higher-rated rows, plus the count in earlier buckets of the same rating,
    plus the row number within the bucket. Ties larger than ``ordinary_tie`` are bucketed by id
    range and other ties form one bucket each, so there are far fewer buckets than rows. Group keys
    must not be null.
    """
    tie_key = [*within, "_tie"]
    bucket_key = [*within, "_tie", "_cell"]
    keyed = df.withColumn("_tie", struct("rating"))
    bucketed = flag_hot_keys(
        keyed, find_hot_keys(keyed, tie_key, ordinary_tie)
    ).withColumn(
        "_cell", shiftright("player_id", _CELL_BITS) * isnotnull("_crowded").cast("int")
    )
    bucket_counts = bucketed.groupBy(*bucket_key).count()
    # Each rating's offset row counts all higher-rated rows. Its bucket is null, so it sorts first.
    rating_offsets = (
        bucket_counts.groupBy(*tie_key)
        .agg(F.sum("count").alias("size"))
        .select(
            *tie_key,
            count_preceding("size", within, [desc_nulls_last("_tie.rating")]).alias(
                "count"
            ),
        )
    )
    bucket_offsets = bucket_counts.unionByName(
        rating_offsets, allowMissingColumns=True
    ).select(*bucket_key, count_preceding("count", tie_key, ["_cell"]).alias("_ahead"))
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("player_id")
    )
    rank = (col("_ahead") + row_number).cast("int")
    return bucketed.join(bucket_offsets, bucket_key).select(
        *df.columns, rank.alias("rank")
    )
