"""Forward-fill missing rating list periods with each key's last known row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, posexplode, sequence

from rookledger.operators.keyed import max_id_subquery, skew_join
from rookledger.operators.ranking import number_rows
from rookledger.sources.scratch import materialize


def forward_fill(
    df: DataFrame, key_cols: Sequence[str], periods: DataFrame
) -> DataFrame:
    """Forward-fill each key's missing ``periods``, flagging the filled rows as ``carried``.

    ``df`` must include the columns of ``periods`` and have at most one row per key and period. Each
    row is exploded over only the periods it covers, so the cost scales with the output size.
    """
    period_cols = periods.columns
    calendar = materialize(number_rows(periods.distinct(), period_cols, "_list"))
    next_period = lead("_list").over(Window.partitionBy(*key_cols).orderBy("_list"))
    intervals = skew_join(df, calendar, period_cols).withColumn(
        "_until", next_period - 1
    )
    closed_intervals = intervals.withColumn(
        "_until", coalesce("_until", max_id_subquery(calendar, "_list"))
    )
    covered_periods = posexplode(sequence("_list", "_until")).alias("_age", "_list")
    filled = skew_join(
        closed_intervals.select(*df.drop(*period_cols).columns, covered_periods),
        calendar,
        ["_list"],
    )
    return filled.select(*df.columns, (col("_age") > 0).alias("carried"))
