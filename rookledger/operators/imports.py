"""Merge monthly player lists and incoming ratings into the players and rating history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from rookledger.functions.periods import year_and_month
from rookledger.operators.history import (
    MONTH_KEY,
    PLAYER_MONTH_KEY,
    flag_superseded,
    get_latest_months,
)
from rookledger.operators.keyed import (
    last_per_key,
    join_known_players,
    get_rows_to_insert,
)
from rookledger.schemas import conform_to_schema

# Maps monthly list column names to players table column names.
PLAYER_COLUMN_MAPPING = {
    "nom": "name",
    "titre": "title",
    "sexe": "gender",
    "pays": "country",
    "annee_naissance": "birth_year",
    "elo_standard": "rating",
}


def to_players_schema(list_rows: DataFrame) -> DataFrame:
    """Map monthly list rows to the players table's columns, dropping rows with no id or name."""
    valid_rows = list_rows.filter("player_id IS NOT NULL AND nom IS NOT NULL")
    renamed = valid_rows.withColumnsRenamed(PLAYER_COLUMN_MAPPING).drop("idx", "age")
    return renamed.withColumn("birth_year", col("birth_year").try_cast("int"))


def to_history_schema(rating_rows: DataFrame) -> DataFrame:
    """Map rating rows to the history's columns, splitting the date into ``year`` and ``month``."""
    with_year_month = rating_rows.withColumns(year_and_month("list_date"))
    return with_year_month.withColumnRenamed("elo_standard", "rating").drop(
        "list_date", "received_at"
    )


def dated_arrivals(rankings_import: DataFrame) -> DataFrame:
    """Convert incoming ratings that have a player id and a list date to history rows."""
    return to_history_schema(
        rankings_import.filter("player_id IS NOT NULL AND list_date IS NOT NULL")
    )


def new_players(players: DataFrame, players_import: DataFrame) -> DataFrame:
    """Return the first incoming row for each player not already in ``players``."""
    new_rows = get_rows_to_insert(
        players, to_players_schema(players_import), ["player_id"], ["arrival_no"]
    )
    return conform_to_schema(new_rows, "players")


def new_history(
    rankings: DataFrame, rankings_import: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the first incoming rating for each month missing from a known player's history."""
    incoming = join_known_players(dated_arrivals(rankings_import), players)
    return conform_to_schema(
        get_rows_to_insert(rankings, incoming, PLAYER_MONTH_KEY, ["arrival_no"]),
        "rankings",
    )


def upsert_players(players: DataFrame, players_import: DataFrame) -> DataFrame:
    """Return the players table with each player's latest monthly list row upserted.

    An incoming row overwrites all attributes, even with nulls. Only ``join_date`` is preserved,
    because the lists do not include it.
    """
    incoming = to_players_schema(players_import.filter("list_date IS NOT NULL"))
    latest = last_per_key(incoming, ["player_id"], ["list_date", "arrival_no"])
    attributes = struct(*players.drop("player_id", "join_date").columns)
    joined = players.select("player_id", "join_date", attributes.alias("stored")).join(
        latest.select("player_id", attributes.alias("listed")), "player_id", "full"
    )
    merged = joined.withColumn("current", coalesce("listed", "stored"))
    return merged.select("player_id", "current.*", "join_date")


def classify_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Add a ``change`` column to ``after``, marking each row as inserted, updated or unchanged."""
    row_struct = struct(*after.columns)
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(key, row_struct.alias("before")), key, "left")
    return joined.select(*after.columns, change_type.alias("change"))


def get_latest_incoming_ratings(incoming: DataFrame) -> DataFrame:
    """Return the last rating received for each player's latest month, in batch or streaming."""
    latest = F.max(struct(*MONTH_KEY, "arrival_no", "rating")).alias("newest")
    return incoming.groupBy("player_id").agg(latest).select("player_id", "newest.*")


def get_rating_updates(incoming: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each player's latest incoming rating, unless the history has a later month.

    Null ratings are included.
    """
    flagged = flag_superseded(
        get_latest_incoming_ratings(incoming), get_latest_months(rankings)
    )
    return flagged.filter("NOT superseded").selectExpr(
        "player_id", "rating", "arrival_no AS applied_arrival_no"
    )


def set_ratings(players: DataFrame, ratings: DataFrame) -> DataFrame:
    """Overwrite ``rating`` for the players in ``ratings``, even if the new value is null."""
    updates = ratings.withColumn("new", struct("rating")).drop("rating")
    rating = when(col("new").isNull(), col("rating")).otherwise(col("new.rating"))
    return (
        players.join(updates, "player_id", "left")
        .withColumn("rating", rating)
        .drop("new")
    )
