"""Skew-tolerant joins and per-key deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, expr, lit, pmod

from rookledger.operators.ranking import top_per_group

Transform = Callable[[DataFrame], DataFrame]

# Maximum number of values in an IN filter pushed down for Parquet row group skipping.
_MAX_PUSHDOWN_VALUES = 2_000

# Number of salt buckets that a hot key is split into.
_NUM_SALTS = 1_024


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join that lets Spark split hot keys of ``left`` across tasks.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Neither holds next to
    an aggregation on the same key, as is the case for most joins here. A redundant ``<=>``
    comparison of the key leaves the result unchanged but gives the join its own shuffles, which
    satisfies both conditions. Spark still broadcasts a side that is small enough.

    Two consecutive skew joins on the same key would share a shuffle again, so join the two lookup
    tables first. The result has the columns of ``left``, then the non-key columns of ``right``.
    """
    right_keys = {column: f"_other_{column}" for column in on}
    predicates = [
        f"{left_key} = {right_key}" for left_key, right_key in right_keys.items()
    ]
    join_condition = expr(
        " AND ".join([*predicates, f"{on[0]} <=> {right_keys[on[0]]}"])
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def salt(column: str) -> Column:
    """Hash ``column`` into a fixed number of salt buckets to spread a hot key across tasks."""
    return pmod(F.hash(column), lit(_NUM_SALTS))


def flag_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true if the row has a match in ``keys``. Null keys never match."""
    lookup = keys.distinct().withColumn(flag_col, lit(True))
    return skew_join(df, lookup, keys.columns, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def join_known_players(
    df: DataFrame, players: DataFrame, *player_columns: str
) -> DataFrame:
    """Keep the rows whose ``player_id`` is in ``players``, adding any ``player_columns``."""
    how = "inner" if player_columns else "left_semi"
    return skew_join(
        df, players.select("player_id", *player_columns), ["player_id"], how
    )


def build_id_filter(ids: DataFrame) -> Transform:
    """Build a transform that keeps the rows matching ``ids``, a single-column DataFrame.

    The ids are evaluated eagerly to enable predicate pushdown. A small set becomes an IN filter,
    and a larger one becomes a range filter followed by a semi join.
    """
    (column,) = ids.columns
    ids = ids.dropna().distinct()
    values = [value for (value,) in ids.take(_MAX_PUSHDOWN_VALUES + 1)]
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        in_list = ", ".join(str(int(value)) for value in values) or "NULL"
        return lambda df: df.filter(f"{column} IN ({in_list})")
    in_range = col(column).between(*ids.agg(F.min(column), F.max(column)).head())
    return lambda df: skew_join(df.filter(in_range), ids, [column], "left_semi")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, reducing map-side before the shuffle."""
    return top_per_group(df, key, [asc(column) for column in order_by], 1)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, reducing map-side before the shuffle."""
    return top_per_group(df, key, [desc(column) for column in order_by], 1)


def get_rows_to_insert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the first incoming row for each key not in ``existing`` (insert-or-ignore)."""
    deduplicated = first_per_key(incoming, key, order_by)
    new_rows = deduplicated.join(
        existing.select(*key).distinct(), list(key), "left_anti"
    )
    return new_rows.select(*incoming.columns)


def max_id_subquery(df: DataFrame, column: str) -> Column:
    """Return a scalar subquery for the maximum of ``column``, or 0 if there is none."""
    return df.select(coalesce(F.max(column), lit(0))).scalar()
