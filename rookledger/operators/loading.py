"""Parse numbered CSV lines into typed tables, and report malformed lines and dropped duplicates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rookledger.functions.csv_fields import (
    build_fast_path_pattern,
    parse_value,
    split_fields,
    unquote,
    strip_trailing_cr,
)
from rookledger.functions.results import normalize_result
from rookledger.operators.history import MONTH_KEY
from rookledger.operators.imports import to_history_schema, to_players_schema
from rookledger.operators.keyed import first_per_key, join_known_players
from rookledger.operators.ranking import rank_by_rating
from rookledger.schemas import CSV_LAYOUTS, DATE, ID, INT, conform_to_schema

LINE_ORDER = ["file_no", "line_no"]

# Maps the host city and country columns to their names in the tournaments table.
TOURNAMENT_COLUMN_MAPPING = {"city": "location", "country": "category"}


def is_data_line() -> Column:
    """Return a predicate that excludes header and empty lines."""
    return (col("line_no") != 1) & ~col("line").isin("", "\r")


def parse_raw_records(lines: DataFrame, layout: str) -> DataFrame:
    """Split the layout's correctly quoted data lines into string columns, mapped by position.

    Missing fields are null and extra ones are ignored.
    """
    data_lines = lines.filter((col("layout") == layout) & is_data_line())
    tokenized = _with_fields(data_lines).filter(col("fields").isNotNull())
    fields = enumerate(CSV_LAYOUTS[layout].names)
    return tokenized.select(
        *LINE_ORDER, *[unquote(get("fields", i)).alias(name) for i, name in fields]
    )


def coerce_types(raw_records: DataFrame, layout: str) -> DataFrame:
    """Cast raw records to the layout's types. Empty and unparseable fields become null."""
    return raw_records.withColumns(
        {
            field.name: parse_value(col(field.name), field.dataType)
            for field in CSV_LAYOUTS[layout]
        }
    )


def records(lines: DataFrame, layout: str) -> DataFrame:
    """Parse the layout's lines into typed records, keeping ``file_no`` and ``line_no``."""
    return coerce_types(parse_raw_records(lines, layout), layout)


def parse_players(lines: DataFrame) -> DataFrame:
    """Build the players table from each player's first record with a name, without merging."""
    player_records = to_players_schema(records(lines, "players"))
    return conform_to_schema(
        first_per_key(player_records, ["player_id"], LINE_ORDER), "players"
    )


def parse_player_ids(lines: DataFrame) -> DataFrame:
    """Return only the ids of ``parse_players``, which avoids selecting a record per player."""
    return to_players_schema(records(lines, "players")).select("player_id").distinct()


def parse_rankings(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Build the history of known players, keeping duplicates and ranking each month by rating."""
    history = join_known_players(to_history_schema(records(lines, "rankings")), players)
    return conform_to_schema(
        rank_by_rating(history, within=MONTH_KEY, then=LINE_ORDER), "rankings"
    )


def parse_tournaments(lines: DataFrame) -> DataFrame:
    """Build the tournaments table, keeping the first record per tournament."""
    deduplicated = first_per_key(
        _parse_tournament_records(lines), ["tournament_id"], LINE_ORDER
    )
    return conform_to_schema(
        deduplicated.withColumnsRenamed(TOURNAMENT_COLUMN_MAPPING), "tournaments"
    )


def parse_registrations(lines: DataFrame) -> DataFrame:
    """Build the registrations table, one row per record. Any non-zero fee flag means paid."""
    registrations = records(lines, "registrations").withColumn(
        "fee_paid", col("fee_paid") != 0
    )
    return conform_to_schema(registrations, "registrations")


def get_first_game_records(lines: DataFrame) -> DataFrame:
    """Return each game's first record, with games table column names and its file and line."""
    return first_per_key(_parse_game_records(lines), ["game_id"], LINE_ORDER)


def games_from(lines: DataFrame) -> DataFrame:
    """Build the games table with normalized draw notation. Registrations are not checked."""
    return conform_to_schema(get_first_game_records(lines), "games")


def get_record_lineage(lines: DataFrame) -> DataFrame:
    """Return the source file and line of each player, tournament and game.

    ``candidates`` counts the records with that id, and ``overruled`` counts those that differ from
    the loaded record. Both use partial aggregation, so they scale to heavily duplicated ids.
    """

    def build_lineage(table: str, key: str, source_records: DataFrame) -> DataFrame:
        versions = source_records.groupBy(
            *source_records.drop(*LINE_ORDER).columns
        ).agg(F.min(struct(*LINE_ORDER)).alias("line"), count("*").alias("nb"))
        per_id = versions.groupBy(col(key).alias("row_id")).agg(
            F.min(struct("line", "nb")).alias("winner"), F.sum("nb").alias("candidates")
        )
        return per_id.selectExpr(
            f"'{table}' AS table_name",
            "row_id",
            "winner.line.*",
            "candidates",
            "candidates - winner.nb AS overruled",
        )

    return (
        build_lineage(
            "players", "player_id", to_players_schema(records(lines, "players"))
        )
        .union(
            build_lineage(
                "tournaments", "tournament_id", _parse_tournament_records(lines)
            )
        )
        .union(build_lineage("games", "game_id", _parse_game_records(lines)))
    )


def count_files_and_lines(lines: DataFrame) -> DataFrame:
    """Count ``files`` and ``data_lines`` per layout, including malformed lines."""
    per_file = lines.groupBy("layout", "file_no").agg(
        count_if(is_data_line()).alias("lines")
    )
    return per_file.groupBy("layout").agg(
        count("*").alias("files"), F.sum("lines").alias("data_lines")
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that cannot be fully parsed, unchanged, with their ``problems``."""
    matches_fast_path = _by_layout(
        lambda schema: col("line").rlike(build_fast_path_pattern(schema))
    )
    checked = _with_column_evaluated_once(
        _with_fields(lines.filter(is_data_line() & ~matches_fast_path)),
        "problems",
        _detect_line_problems(),
    )
    return checked.filter(size("problems") > 0).drop("fields")


def explode_problems(malformed_lines: DataFrame) -> DataFrame:
    """Explode the output of ``find_malformed_lines`` to one row per problem.

    Line-level problems have ``field_no`` 0.
    """
    exploded = malformed_lines.select(*LINE_ORDER, "layout", inline("problems"))
    return exploded.select(*LINE_ORDER, "field_no", "layout", "problem", "raw_value")


def _parse_tournament_records(lines: DataFrame) -> DataFrame:
    return records(lines, "tournaments").filter("tournament_id IS NOT NULL")


def _parse_game_records(lines: DataFrame) -> DataFrame:
    game_records = records(lines, "games").filter("game_id IS NOT NULL")
    return game_records.withColumn("result", normalize_result()).withColumnRenamed(
        "format", "termination"
    )


def _by_layout(build_expr: Callable[[StructType], Column]) -> Column:
    """Apply ``build_expr`` to the schema of each line's layout; null for an unknown layout."""
    cases = [
        when(col("layout") == name, build_expr(schema))
        for name, schema in CSV_LAYOUTS.items()
    ]
    return coalesce(*cases)


def _with_fields(lines: DataFrame) -> DataFrame:
    return _with_column_evaluated_once(
        lines, "fields", split_fields(strip_trailing_cr(col("line")))
    )


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so that filters on it do not recompute it."""
    return df.withColumn(name, explode(array(expr)))


def _detect_line_problems() -> Column:
    """Build an array of a line's parsing problems from its ``layout`` and ``fields``."""

    def build_problem(
        name: str, field_no: Column | int = 0, raw_value: Column | None = None
    ) -> Column:
        return struct(
            lit(field_no).alias("field_no"),
            lit(name).alias("problem"),
            lit(raw_value).cast("string").alias("raw_value"),
        )

    field_types = _by_layout(
        lambda schema: lit([field.dataType.typeName() for field in schema])
    )

    def validate_field(field: Column, index: Column) -> Column:
        text = unquote(field)
        type_name = get(field_types, index)
        parse_failed = coalesce(
            *[
                when(
                    type_name == data_type.typeName(),
                    parse_value(text, data_type).isNull(),
                )
                for data_type in (ID, INT, DATE)
            ]
        )
        return when(
            (text != "") & parse_failed,
            build_problem("unreadable_value", index + 1, text),
        )

    line_problem = (
        when(col("fields").isNull(), build_problem("broken_quoting"))
        .when(size("fields") < size(field_types), build_problem("too_few_fields"))
        .when(size("fields") > size(field_types), build_problem("too_many_fields"))
    )
    field_problems = coalesce(transform("fields", validate_field), array())
    return array_compact(concat(array(line_problem), field_problems))
