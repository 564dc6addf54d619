"""Track changes in players' federations and titles across monthly rating lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    struct,
)
from pyspark.sql.window import WindowSpec

from rookledger.operators.calendars import forward_fill
from rookledger.operators.keyed import last_per_key
from rookledger.sources.scratch import materialize

_MOVEMENT_COLUMNS = ["newcomers", "arrivals", "departures"]


def federation_changes(players_import: DataFrame) -> DataFrame:
    """Return a row for each list where a player's country differs from their last known one."""
    snapshots = _deduplicate_player_lists(
        players_import.filter(col("pays") != ""), "pays"
    )
    with_previous = snapshots.select(
        "player_id",
        "list_date",
        lag("list_date").over(_career_window()).alias("previous_list_date"),
        lag("pays").over(_career_window()).alias("old_country"),
        col("pays").alias("new_country"),
    )
    return with_previous.filter("old_country != new_country")


def title_history(players_import: DataFrame) -> DataFrame:
    """Build an SCD Type 2 title history, including untitled periods. The latest is open-ended."""
    title = col("title")
    snapshots = _deduplicate_player_lists(players_import, "titre").withColumns(
        {
            "title": nullif("titre", lit("")),
            "list_no": row_number().over(_career_window()),
            "all_lists": count("*").over(Window.partitionBy("player_id")),
        }
    )
    is_period_start = (col("list_no") == 1) | ~title.eqNullSafe(
        lag(title).over(_career_window())
    )
    period_starts = snapshots.withColumn("opens_period", is_period_start).filter(
        "opens_period"
    )
    next_list_no = coalesce(
        lead("list_no").over(_career_window()), col("all_lists") + 1
    )
    return period_starts.select(
        "player_id",
        col("list_date").alias("valid_from"),
        lead("list_date").over(_career_window()).alias("valid_to"),
        "title",
        (next_list_no - col("list_no")).alias("lists"),
    )


def federation_membership(players_import: DataFrame) -> DataFrame:
    """Compute each country's member count, movements and mean rating per list since its first.

    Players missing from a list remain members. Totals are cumulative sums of per-list deltas, so
    player rows are never replicated across lists and even a large country needs one row per list.
    """
    deltas = materialize(_membership_changes(players_import))
    window = Window.partitionBy("country").orderBy("list_date")
    totals = deltas.withColumns(
        {c: F.sum(c).over(window) for c in ("members", "rated", "points")}
    )
    return forward_fill(totals, ["country"], deltas.select("list_date")).selectExpr(
        "country",
        "list_date",
        "members",
        *[f"if(carried, 0, {column}) AS {column}" for column in _MOVEMENT_COLUMNS],
        "try_divide(points, rated) AS elo_moyen",
    )


def _membership_changes(players_import: DataFrame) -> DataFrame:
    """Compute deltas per country and list: add each row and retract the player's previous one."""
    snapshots = _deduplicate_player_lists(
        players_import.filter(col("pays") != ""), "pays", "elo_standard"
    )
    state = struct(col("pays").alias("country"), col("elo_standard").alias("elo"))
    transitions = snapshots.select(
        "list_date", state.alias("new"), lag(state).over(_career_window()).alias("old")
    )
    deltas = transitions.selectExpr(
        "list_date",
        "stack(2, 1L, new.country, new.elo, old.country, -1L, old.country, old.elo, new.country)"
        " AS (sign, country, elo, other)",
    )
    return (
        deltas.filter("country IS NOT NULL")
        .groupBy("country", "list_date")
        .agg(
            expr("sum(sign) AS members"),
            expr("sum(sign) FILTER (WHERE elo IS NOT NULL) AS rated"),
            expr("sum(sign * elo) AS points"),
            expr("count_if(other IS NULL) AS newcomers"),
            expr("count_if(sign > 0 AND other != country) AS arrivals"),
            expr("count_if(sign < 0 AND other != country) AS departures"),
        )
    )


def _deduplicate_player_lists(players_import: DataFrame, *columns: str) -> DataFrame:
    """Keep the last ingested row per player and list, which bounds each player's window size."""
    key_cols = ["player_id", "list_date"]
    df = players_import.select(*key_cols, *columns, "arrival_no").dropna(
        subset=key_cols
    )
    return last_per_key(df, key_cols, ["arrival_no"])


def _career_window() -> WindowSpec:
    return Window.partitionBy("player_id").orderBy("list_date")
