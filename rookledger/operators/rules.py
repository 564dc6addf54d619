"""Business rules applied when games are inserted and tournaments are deleted.

* Both players of a game must be registered for its tournament.
* Inserting a game archives the current rating of every player with no history row for the month.
* Deleting a tournament writes a row to the audit log.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rookledger.functions.periods import is_month_of
from rookledger.functions.results import normalize_result
from rookledger.operators.keyed import first_per_key, flag_matches, max_id_subquery
from rookledger.operators.ranking import number_rows, rank_by_rating
from rookledger.schemas import conform_to_schema
from rookledger.sources.scratch import materialize

ACCEPTED = "accepted"
RECORDED = "recorded"
UNREGISTERED = "unregistered"

# Submission columns that validation does not use. The PGN text can be many kilobytes long.
DETAIL_COLUMNS = ["round", "game_date", "pgn"]


class UnregisteredPlayerError(ValueError):
    """Raised when a game has a player who is not registered for its tournament."""


def with_verdict(games: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add ``verdict``: 'accepted', or which side is unregistered. Null ids count as unregistered."""
    flagged = games
    for colour in ("white", "black"):
        registration_keys = registrations.selectExpr(
            f"player_id AS {colour}_id", "tournament_id"
        )
        flagged = flag_matches(flagged, registration_keys, f"{colour}_entered")
    white_registered = col("white_entered")
    black_registered = col("black_entered")
    verdict = (
        when(white_registered & black_registered, ACCEPTED)
        .when(white_registered, "black_unregistered")
        .when(black_registered, "white_unregistered")
        .otherwise("both_unregistered")
    )
    return flagged.select(*games.columns, verdict.alias("verdict"))


def require_accepted(validated: DataFrame) -> None:
    """Raise ``UnregisteredPlayerError`` if any game's verdict is not 'accepted'."""
    rejected = validated.filter(col("verdict") != ACCEPTED)
    if game := rejected.select(
        "tournament_id", "white_id", "black_id", "verdict"
    ).head():
        raise UnregisteredPlayerError(
            f"{game.verdict}: {game.white_id} against {game.black_id}"
            f" in tournament {game.tournament_id}"
        )


def validate_submissions(
    submissions: DataFrame,
    submission_log: DataFrame,
    registrations: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Return one row per submission with its ``status`` and, if recorded, its new ``game_id``.

    Batches are atomic: one 'unregistered' submission, in this input or in ``submission_log``,
    marks the rest of its batch 'batch_aborted'. New ids continue from the highest existing id in
    submission order.
    """
    deduplicated = submissions.select(
        "submission_id",
        "batch_id",
        "tournament_id",
        "white_id",
        "black_id",
        normalize_result().alias("result"),
    ).distinct()
    validated = materialize(with_verdict(deduplicated, registrations))
    is_rejected = col("verdict") != ACCEPTED
    previously_failed = submission_log.filter(col("status") == UNREGISTERED).select(
        "batch_id"
    )
    failed_batches = (
        validated.filter(is_rejected).select("batch_id").union(previously_failed)
    )
    status = when(is_rejected, UNREGISTERED).when(col("aborted"), "batch_aborted")
    with_status = flag_matches(validated, failed_batches, "aborted").select(
        *deduplicated.columns, status.otherwise(RECORDED).alias("status")
    )
    is_recorded = col("status") == RECORDED
    numbered = number_rows(with_status.filter(is_recorded), ["submission_id"], "number")
    recorded = numbered.withColumn(
        "game_id", max_id_subquery(games, "game_id") + col("number")
    )
    log_rows = recorded.unionByName(
        with_status.filter(~is_recorded), allowMissingColumns=True
    )
    return conform_to_schema(log_rows, "submission_log")


def get_recorded_games(validated: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build rows for the games table from the output of ``validate_submissions``."""
    return conform_to_schema(
        with_details(validated.filter(col("status") == RECORDED), submissions), "games"
    )


def with_details(selected: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add ``DETAIL_COLUMNS`` to each selected submission, from any one of its duplicates.

    The PGN text is shuffled once, by id, after map-side deduplication.
    """
    key = ["submission_id"]
    return first_per_key(submissions.select(*key, *DETAIL_COLUMNS), key, key).join(
        selected, key
    )


def get_unarchived_players(
    players: DataFrame, rankings: DataFrame, as_of: date
) -> DataFrame:
    """Return the id and rating of players with no history row for the month of ``as_of``."""
    archived = rankings.filter(is_month_of(as_of)).select("player_id").distinct()
    return players.select("player_id", "rating").join(
        archived, "player_id", "left_anti"
    )


def build_month_snapshot(
    players: DataFrame, rankings: DataFrame, as_of: date
) -> DataFrame:
    """Build the missing history rows for the month of ``as_of``, ranking only those rows."""
    ranked = rank_by_rating(get_unarchived_players(players, rankings, as_of))
    snapshot = ranked.withColumns({"year": lit(as_of.year), "month": lit(as_of.month)})
    return conform_to_schema(snapshot, "rankings")


def build_audit_rows(
    deleted: DataFrame, deletions_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Build an audit row per deleted ``tournament_id``, continuing from the highest log id."""
    numbered = number_rows(deleted.select("tournament_id"), ["tournament_id"], "number")
    return numbered.select(
        (max_id_subquery(deletions_log, "id") + col("number")).alias("id"),
        lit("tournament").alias("entity"),
        col("tournament_id").alias("entity_id"),
        lit(as_of).alias("deleted_at"),
    )
