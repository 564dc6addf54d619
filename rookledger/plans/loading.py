"""Jobs that ingest a delivery of CSV files. Here ``data_dir`` is the delivery directory.

Deduplication keeps the first row per id, so file order matters. Files are in natural sort order by
name, unless ``files`` gives an explicit order, e.g. ``players/Mars.csv players/Avril.csv``.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, when

from rookledger.operators import loading
from rookledger.operators.standings import tournament_standings
from rookledger.plans.views import publish_views
from rookledger.schemas import FEED_LOG_SCHEMAS, RECORD_SCHEMAS
from rookledger.session import run_concurrently
from rookledger.sources.database import Database, publish_table
from rookledger.sources.deliveries import read_delivery
from rookledger.sources.scratch import cleaning_up, materialize

Files = list[str] | None


def rating_records(
    spark: SparkSession, data_dir: str, files: Files = None
) -> DataFrame:
    """Parse rating files as a load would, returning typed records with their source file and line."""
    return loading.records(
        read_delivery(spark, data_dir, ["rankings"], files), "rankings"
    )


def load_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Overwrite the players table from monthly player files, keeping the first row per player."""
    lines = read_delivery(spark, data_dir, ["players"], files)
    return publish_table(loading.parse_players(lines), output_dir, "players")


def load_rankings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Overwrite the history from monthly rating files, ranking the delivery's players each month."""
    with cleaning_up():
        lines = read_delivery(spark, data_dir, ["players", "rankings"], files)
        rankings = loading.parse_rankings(lines, loading.parse_player_ids(lines))
        return publish_table(rankings, output_dir, "rankings")


def load_tournaments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Overwrite the tournaments table from files, keeping the first row per tournament."""
    lines = read_delivery(spark, data_dir, ["tournaments"], files)
    return publish_table(loading.parse_tournaments(lines), output_dir, "tournaments")


def load_registrations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Overwrite the registrations table from files, keeping duplicates."""
    lines = read_delivery(spark, data_dir, ["registrations"], files)
    return publish_table(
        loading.parse_registrations(lines), output_dir, "registrations"
    )


def load_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Overwrite the games table from files, normalizing draws and keeping the first row per game."""
    lines = read_delivery(spark, data_dir, ["games"], files)
    return publish_table(loading.games_from(lines), output_dir, "games")


def import_problems(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Report malformed lines and unparseable values, and write the lines to ``quarantined_lines``."""
    malformed = loading.find_malformed_lines(
        read_delivery(spark, data_dir, files=files)
    )
    return loading.explode_problems(
        publish_table(malformed, output_dir, "quarantined_lines")
    )


def rebuild_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Overwrite all five tables from files in one commit, and return load statistics per table.

    Games are clustered by tournament, and the blitz and rapid views are published. The audit log is
    preserved. The logs of applied feed rows are truncated, because the changes they track are
    discarded with the old tables.
    """
    lines = read_delivery(spark, data_dir, files=files)
    db = Database.for_output(spark, output_dir)
    _replace_records(db, lines)
    db.commit()
    publish_views(db, only=["v_top_blitz", "v_top_rapid"], replace=True)

    row_counts = [
        db.table(name).selectExpr(f"'{name}' AS layout", "count(*) AS rows_stored")
        for name in RECORD_SCHEMAS
    ]
    stats = reduce(DataFrame.union, row_counts).join(
        loading.count_files_and_lines(lines), "layout", "left"
    )
    return (
        stats.fillna(0)
        .selectExpr(
            "layout AS table_name",
            "files",
            "data_lines",
            "rows_stored",
            "data_lines - rows_stored AS rows_skipped",
        )
        .orderBy("table_name")
    )


def load_in_given_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Overwrite all five tables, and trace each player, tournament and game to its source line.

    For layouts listed in ``files``, ``file_no`` is the position in that list. For other layouts the
    default order is reversed, so later deliveries take precedence. The lineage is written to the
    ``row_origins`` table.
    """
    listed_layouts = [file.partition("/")[0] for file in files or []]

    def reverse_default_order(df: DataFrame, layout_column: str) -> DataFrame:
        explicit_order = when(col(layout_column).isin(listed_layouts), col("file_no"))
        return df.withColumn(
            "file_no", explicit_order.otherwise(bitwise_not("file_no"))
        )

    lines = reverse_default_order(read_delivery(spark, data_dir, files=files), "layout")
    db = Database.for_output(spark, output_dir)
    lineage, _ = run_concurrently(
        spark,
        lambda: db.replace(
            "row_origins",
            reverse_default_order(loading.get_record_lineage(lines), "table_name"),
        ),
        lambda: _replace_records(db, lines),
    )
    db.commit()
    return lineage


def files_to_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Files = None,
) -> DataFrame:
    """Compute and write the ``standings`` table directly from player and game files."""
    with cleaning_up():
        lines = read_delivery(spark, data_dir, ["players", "games"], files)
        games, players = run_concurrently(
            spark,
            lambda: materialize(loading.games_from(lines)),
            lambda: materialize(loading.parse_players(lines)),
        )
        return publish_table(
            tournament_standings(games, players), output_dir, "standings"
        )


def _replace_records(db: Database, lines: DataFrame) -> None:
    def replace_players_and_rankings() -> None:
        players = db.replace("players", loading.parse_players(lines))
        db.replace("rankings", loading.parse_rankings(lines, players))

    run_concurrently(
        db.spark,
        replace_players_and_rankings,
        lambda: db.replace("tournaments", loading.parse_tournaments(lines)),
        lambda: db.replace("registrations", loading.parse_registrations(lines)),
        lambda: db.replace("games", loading.games_from(lines)),
    )
    for log_table in FEED_LOG_SCHEMAS:
        db.clear(log_table)
