"""Schema definitions for stored tables, incoming feeds and CSV layouts."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = COUNT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Core federation tables. Rating history rows have a rank only when written by a load or archive job.
RECORD_SCHEMAS = {
    "players": _build_schema(
        player_id=ID,
        name=STRING,
        title=STRING,
        country=STRING,
        rating=INT,
        elo_rapid=INT,
        elo_blitz=INT,
        birth_year=INT,
        gender=STRING,
        join_date=DATE,
    ),
    "rankings": _build_schema(
        player_id=ID,
        rating=INT,
        elo_rapid=INT,
        elo_blitz=INT,
        rank=INT,
        month=INT,
        year=INT,
    ),
    "tournaments": _build_schema(
        tournament_id=ID,
        name=STRING,
        start_date=DATE,
        end_date=DATE,
        location=STRING,
        category=STRING,
    ),
    "registrations": _build_schema(
        tournament_id=ID,
        player_id=ID,
        registration_date=DATE,
        start_no=INT,
        bye=INT,
        fee_paid=BOOLEAN,
    ),
    "games": _build_schema(
        game_id=ID,
        tournament_id=ID,
        round=INT,
        board=INT,
        white_id=ID,
        black_id=ID,
        result=STRING,
        termination=STRING,
        game_date=DATE,
        pgn=STRING,
    ),
}

# Staging tables for incoming rows to be applied to the core tables.
FEED_SCHEMAS = {
    "players_import": _build_schema(
        arrival_no=ID,
        list_date=DATE,
        player_id=ID,
        nom=STRING,
        titre=STRING,
        sexe=STRING,
        pays=STRING,
        age=DOUBLE,
        annee_naissance=DOUBLE,
        elo_standard=INT,
        elo_rapid=INT,
        elo_blitz=INT,
    ),
    "rankings_import": _build_schema(
        arrival_no=ID,
        received_at=TIMESTAMP,
        player_id=ID,
        list_date=DATE,
        elo_standard=INT,
        elo_rapid=INT,
        elo_blitz=INT,
    ),
    "game_submissions": _build_schema(
        submission_id=ID,
        batch_id=ID,
        submitted_at=TIMESTAMP,
        tournament_id=ID,
        round=INT,
        white_id=ID,
        black_id=ID,
        result=STRING,
        game_date=DATE,
        pgn=STRING,
    ),
    "change_requests": _build_schema(
        request_id=ID,
        batch_id=ID,
        requested_at=TIMESTAMP,
        kind=STRING,
        player_id=ID,
        tournament_id=ID,
        delta=INT,
        name=STRING,
        title=STRING,
        country=STRING,
        rating=INT,
        birth_year=INT,
        gender=STRING,
        city=STRING,
        start_date=DATE,
        end_date=DATE,
    ),
    "csv_lines": _build_schema(file_no=ID, line_no=ID, layout=STRING, line=STRING),
}

# Logs of processed feed rows. Reruns skip these rows to stay idempotent.
FEED_LOG_SCHEMAS = {
    "request_log": _build_schema(
        request_id=ID,
        batch_id=ID,
        kind=STRING,
        player_id=ID,
        tournament_id=ID,
        rejection=STRING,
    ),
    "arrival_log": _build_schema(arrival_no=ID),
    "submission_log": _build_schema(
        submission_id=ID,
        batch_id=ID,
        status=STRING,
        game_id=ID,
        tournament_id=ID,
        white_id=ID,
        black_id=ID,
        result=STRING,
    ),
}

_VALIDATED_SUBMISSIONS_SCHEMA = StructType(
    [*FEED_SCHEMAS["game_submissions"], StructField("verdict", STRING)]
)
_SEEN_SUBMISSIONS_SCHEMA = _build_schema(day_no=INT, submission_id=ID)

# Tables maintained by the streaming jobs.
LIVE_SCHEMAS = {
    "seen_by_game_validation": _SEEN_SUBMISSIONS_SCHEMA,
    "seen_by_standings": _SEEN_SUBMISSIONS_SCHEMA,
    "seen_by_daily_results": _SEEN_SUBMISSIONS_SCHEMA,
    "accepted_submissions": _VALIDATED_SUBMISSIONS_SCHEMA,
    "quarantined_submissions": _VALIDATED_SUBMISSIONS_SCHEMA,
    "current_ratings": _build_schema(
        player_id=ID, rating=INT, year=INT, month=INT, applied=BOOLEAN
    ),
    "archived_on_game": _build_schema(player_id=ID, year=INT, month=INT),
    "live_results": _build_schema(
        submission_id=ID,
        tournament_id=ID,
        white_id=ID,
        black_id=ID,
        result=STRING,
    ),
    "live_pairs": _build_schema(
        tournament_id=ID,
        white_id=ID,
        black_id=ID,
        white_pts=DOUBLE,
        black_pts=DOUBLE,
    ),
    "live_scores": _build_schema(
        tournament_id=ID, player_id=ID, pts=DOUBLE, sb_score=DOUBLE
    ),
    "live_basis": _build_schema(version=STRING),
    "game_origins": _build_schema(game_id=ID, file_key=STRING, line_no=ID),
    "live_standings": _build_schema(
        tournament_id=ID,
        player_id=ID,
        name=STRING,
        pts=DOUBLE,
        sb_score=DOUBLE,
        classement=INT,
    ),
    "live_form": _build_schema(
        player_id=ID,
        nb=COUNT,
        last_game_id=ID,
        last5_results=STRING,
        recent=ArrayType(_build_schema(game_id=ID, is_white=BOOLEAN, letter=STRING)),
    ),
    "daily_results": _build_schema(
        submitted_on=DATE,
        nb=COUNT,
        white_wins=COUNT,
        black_wins=COUNT,
        draws=COUNT,
        other_results=COUNT,
    ),
}

# Sort order preserved during compaction, so lookups can skip most files.
LOOKUP_SORT_COLUMNS = {
    **{
        name: schema.names
        for name, schema in LIVE_SCHEMAS.items()
        if name.startswith("seen_by_")
    },
    "live_pairs": ["tournament_id", "white_id", "black_id"],
    "game_origins": ["game_id"],
}

# These tables are sorted on every write.
CLUSTER_COLUMNS = {"games": ["tournament_id", "game_id"]}

# Files are not sorted by these lookup IDs, so each row group records which IDs it contains.
LOOKUP_ID_COLUMNS = {
    "games": ["white_id", "black_id"],
    "players": ["player_id"],
    "live_pairs": ["white_id", "black_id"],
}

# Quarantine tables for rows that repairs removed from the core tables.
QUARANTINE_SCHEMAS = {
    f"removed_{name}": StructType([*schema, StructField("reason", STRING)])
    for name, schema in RECORD_SCHEMAS.items()
}

# Tables that read as empty until their first write.
ON_DEMAND_SCHEMAS = {
    "deletions_log": _build_schema(
        id=ID, entity=STRING, entity_id=ID, deleted_at=TIMESTAMP
    ),
    **FEED_LOG_SCHEMAS,
    **LIVE_SCHEMAS,
    **QUARANTINE_SCHEMAS,
}

PUBLISHED_SCHEMAS = {
    "rating_lists": _build_schema(
        time_control=STRING,
        year=INT,
        month=INT,
        player_id=ID,
        rating=INT,
        carried=BOOLEAN,
        rank=INT,
        gain=INT,
        nb_games=COUNT,
    ),
}

# These tables are partitioned on disk by the given columns and are always overwritten in full.
PARTITION_COLUMNS = {"rating_lists": ["time_control", "year", "month"]}

TABLE_SCHEMAS = {
    **RECORD_SCHEMAS,
    **FEED_SCHEMAS,
    **ON_DEMAND_SCHEMAS,
    **PUBLISHED_SCHEMAS,
}

# Schema for each CSV file type, with columns in file order.
CSV_LAYOUTS = {
    "players": _build_schema(
        idx=INT,
        player_id=ID,
        nom=STRING,
        titre=STRING,
        sexe=STRING,
        pays=STRING,
        age=INT,
        annee_naissance=INT,
        elo_standard=INT,
        elo_rapid=INT,
        elo_blitz=INT,
    ),
    "rankings": _build_schema(
        player_id=ID,
        list_date=DATE,
        elo_standard=INT,
        elo_rapid=INT,
        elo_blitz=INT,
    ),
    "tournaments": _build_schema(
        tournament_id=ID,
        name=STRING,
        city=STRING,
        country=STRING,
        start_date=DATE,
        end_date=DATE,
    ),
    "registrations": _build_schema(
        tournament_id=ID,
        player_id=ID,
        registration_date=DATE,
        start_no=INT,
        bye=INT,
        fee_paid=INT,
    ),
    "games": _build_schema(
        game_id=ID,
        tournament_id=ID,
        game_date=DATE,
        white_id=ID,
        black_id=ID,
        result=STRING,
        format=STRING,
    ),
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the schema of ``table``, filling missing ones with null."""
    input_columns = set(df.columns)
    select_exprs = []
    for field in TABLE_SCHEMAS[table]:
        value = f"`{field.name}`" if field.name in input_columns else "NULL"
        select_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*select_exprs)
