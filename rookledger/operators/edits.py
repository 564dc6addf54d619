"""Validate and apply edit requests for players, tournaments and registrations.

Each function expects requests already filtered to the kind it handles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, posexplode, when

from rookledger.operators.keyed import flag_matches, max_id_subquery, skew_join
from rookledger.operators.loading import TOURNAMENT_COLUMN_MAPPING
from rookledger.operators.players import best
from rookledger.operators.ranking import number_rows
from rookledger.schemas import conform_to_schema

# Maps each table to its (tournament id columns, player id columns).
ID_COLUMNS = {
    "players": ([], ["player_id"]),
    "rankings": ([], ["player_id"]),
    "tournaments": (["tournament_id"], []),
    "registrations": (["tournament_id"], ["player_id"]),
    "games": (["tournament_id"], ["white_id", "black_id"]),
}


def validate_new_players(
    requests: DataFrame, request_log: DataFrame, players: DataFrame
) -> DataFrame:
    """Add a ``rejection`` reason, null if accepted. A new player needs an unused id and a name."""
    missing_field_error = when(col("player_id").isNull(), "missing_id").when(
        col("name").isNull(), "missing_name"
    )
    return _validate_inserts(
        requests, request_log, players, "player_id", missing_field_error
    )


def validate_new_tournaments(
    requests: DataFrame, request_log: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Add a ``rejection`` reason, null if accepted. The id is optional but must be unused."""
    return _validate_inserts(
        requests, request_log, tournaments, "tournament_id", lit(None)
    )


def _validate_inserts(
    requests: DataFrame,
    request_log: DataFrame,
    existing: DataFrame,
    key_col: str,
    field_error: Column,
) -> DataFrame:
    """Reject every batch containing an invalid request or an existing or already requested id.

    Ids and failed batches from previously validated requests in ``request_log`` also count.
    """
    all_requests = requests.select(key_col, "request_id").union(
        request_log.select(key_col, "request_id")
    )
    first_requests = all_requests.groupBy(key_col).agg(
        F.min("request_id").alias("first_request")
    )
    id_status = first_requests.join(
        existing.select(key_col, lit(True).alias("taken")), key_col, "left"
    )
    joined = skew_join(requests, id_status, [key_col], "left")
    duplicate_error = when(col("taken"), "id_taken").when(
        col("first_request") < col("request_id"), "id_requested_before"
    )
    validated = joined.withColumn("fault", coalesce(field_error, duplicate_error))
    prior_failures = request_log.filter("rejection IS NOT NULL").select("batch_id")
    failed_batches = (
        validated.filter("fault IS NOT NULL").select("batch_id").union(prior_failures)
    )
    rejection = coalesce("fault", when(col("in_failed_batch"), "batch_rejected"))
    return flag_matches(validated, failed_batches, "in_failed_batch").select(
        *requests.columns, rejection.alias("rejection")
    )


def build_player_rows(validated_requests: DataFrame) -> DataFrame:
    """Build player rows from accepted requests. Columns that requests do not provide are null."""
    return conform_to_schema(validated_requests.filter("rejection IS NULL"), "players")


def build_tournament_rows(
    validated_requests: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Build rows for accepted tournaments. Generated ids follow the highest stored or given id."""
    accepted = validated_requests.filter("rejection IS NULL").select(
        "request_id",
        "tournament_id",
        "name",
        "start_date",
        "end_date",
        *TOURNAMENT_COLUMN_MAPPING
    )
    with_id = accepted.filter("tournament_id IS NOT NULL")
    used_ids = tournaments.select("tournament_id").union(
        with_id.select("tournament_id")
    )
    numbered = number_rows(
        accepted.filter("tournament_id IS NULL"), ["request_id"], "number"
    )
    new_id = max_id_subquery(used_ids, "tournament_id") + col("number")
    inserts = with_id.unionByName(
        numbered.withColumn("tournament_id", new_id).drop("number")
    )
    return conform_to_schema(
        inserts.withColumnsRenamed(TOURNAMENT_COLUMN_MAPPING), "tournaments"
    )


def rejected_batches(request_log: DataFrame) -> DataFrame:
    """Summarize each rejected batch with its size, first invalid request and rejection reason."""
    invalid_request_id = when(col("rejection") != "batch_rejected", col("request_id"))
    return (
        request_log.filter("rejection IS NOT NULL")
        .groupBy("kind", "batch_id")
        .agg(
            count("*").alias("requests"),
            F.min(invalid_request_id).alias("faulty_request_id"),
            min_by("rejection", invalid_request_id).alias("reason"),
        )
    )


def build_top_player_registrations(
    requests: DataFrame, players: DataFrame, top_n: int = 8
) -> DataFrame:
    """Build paid registrations for the ``top_n`` players in each requested tournament."""
    top_player_ids = [
        row.player_id for row in best(players, top_n).select("player_id").collect()
    ]
    tournaments = requests.select("tournament_id").dropna().distinct()
    entries = tournaments.select(
        "tournament_id",
        posexplode(lit(top_player_ids).cast("array<bigint>")).alias(
            "place", "player_id"
        ),
    )
    return conform_to_schema(
        entries.selectExpr(
            "*", "place + 1 AS start_no", "0 AS bye", "true AS fee_paid"
        ),
        "registrations",
    )


def adjust_ratings(players: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the summed rating deltas, keeping the original as ``old_rating``. Nulls stay null."""
    total_deltas = requests.groupBy("player_id").agg(F.sum("delta").alias("delta"))
    new_rating = (col("rating") + coalesce("delta", lit(0))).cast("int")
    joined = players.join(total_deltas, "player_id", "left")
    return joined.withColumns({"old_rating": col("rating"), "rating": new_rating}).drop(
        "delta"
    )


def find_existing_ids(
    requests: DataFrame, existing: DataFrame, key_col: str
) -> DataFrame:
    """Return the distinct requested ids that are present in ``existing``."""
    return requests.select(key_col).distinct().join(existing, key_col, "left_semi")


def with_deletion_cause(
    table: str, df: DataFrame, tournament_ids: DataFrame, player_ids: DataFrame
) -> DataFrame:
    """Add the cascade delete ``cause``: 'tournament', 'player', 'both', or null if unaffected."""
    flagged = df
    for ids, id_cols, flag_col in zip(
        (tournament_ids, player_ids), ID_COLUMNS[table], ("by_tournament", "by_player")
    ):
        flagged = flagged.withColumn(flag_col, lit(False))
        for id_col in id_cols:
            with_matches = flag_matches(flagged, ids.toDF(id_col), "hit")
            flagged = with_matches.withColumn(
                flag_col, col(flag_col) | col("hit")
            ).drop("hit")
    cause = (
        when(col("by_tournament") & col("by_player"), "both")
        .when(col("by_tournament"), "tournament")
        .when(col("by_player"), "player")
    )
    return flagged.select(*df.columns, cause.alias("cause"))


def with_orphan_counts(
    audit_df: DataFrame, registrations: DataFrame, games: DataFrame
) -> DataFrame:
    """Add counts of the registrations and games still referencing each audit row's tournament."""
    result = audit_df
    for count_col, df in {
        "registrations_left": registrations,
        "games_left": games,
    }.items():
        counts = df.groupBy(col("tournament_id").alias("entity_id")).agg(
            count("*").alias(count_col)
        )
        result = result.join(counts, "entity_id", "left").fillna(0, [count_col])
    return result.select(*audit_df.columns, "registrations_left", "games_left")
