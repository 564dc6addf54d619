"""Data quality checks for constraints that Parquet cannot enforce. Valid tables yield no rows."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    inline,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    when,
)

from rookledger.functions.results import LEGAL_RESULTS
from rookledger.operators import packed_rows
from rookledger.operators.edits import ID_COLUMNS
from rookledger.operators.history import HAS_MONTH, MONTH_KEY, PLAYER_MONTH_KEY
from rookledger.operators.keyed import last_per_key, join_known_players, salt
from rookledger.operators.sieve import (
    build_bloom_filter,
    find_duplicate_keys,
    split_by_bloom_filters,
)
from rookledger.sources.scratch import materialize

# Below this row count, packing is not worth the startup cost of Python workers.
_MIN_ROWS_TO_PACK = 100_000


def game_violation_conditions() -> dict[str, Column]:
    """Return row-level violation predicates for games. A null result or id is not a violation."""
    return {
        "bad_result": ~col("result").isin(*LEGAL_RESULTS),
        "self_play": col("white_id") == col("black_id"),
    }


def find_domain_violations(games: DataFrame, players_import: DataFrame) -> DataFrame:
    """Return one row per violation: invalid results, self-play and imported rows with null names."""
    import_rules = {"null_name": col("nom").isNull()}
    return _find_rule_violations(
        games, "games", "game_id", game_violation_conditions()
    ).unionByName(
        _find_rule_violations(
            players_import, "players_import", "arrival_no", import_rules
        )
    )


def _find_rule_violations(
    df: DataFrame, table: str, key: str, rules: dict[str, Column]
) -> DataFrame:
    violated_rules = array(
        *[when(condition, name) for name, condition in rules.items()]
    )
    violations = df.filter(reduce(lambda a, b: a | b, rules.values())).select(
        lit(table).alias("table_name"),
        col(key).alias("row_id"),
        explode(violated_rules).alias("rule"),
    )
    return violations.filter("rule IS NOT NULL")


def summarize_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return each duplicate key with its row count and number of distinct row ``versions``."""
    candidates, _ = split_by_bloom_filters(
        df, (key, build_bloom_filter(find_duplicate_keys(df, key)))
    )
    versions = candidates.groupBy(*df.columns).count()
    counts = versions.groupBy(*key).agg(
        F.sum("count").alias("nb"), count("*").alias("versions")
    )
    return counts.filter("nb > 1")


def find_unique_key_violations(
    registrations: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Find duplicate tournament registrations and duplicate player-month history rows."""
    duplicate_registrations = summarize_duplicate_keys(
        registrations, ["tournament_id", "player_id"]
    )
    # Ignore rank: otherwise identical history rows are assigned different ranks on load.
    duplicate_months = summarize_duplicate_keys(rankings.drop("rank"), PLAYER_MONTH_KEY)
    violations = duplicate_registrations.withColumn(
        "table_name", lit("registrations")
    ).unionByName(
        duplicate_months.withColumn("table_name", lit("rankings")),
        allowMissingColumns=True,
    )
    return violations.select(
        "table_name", "tournament_id", *PLAYER_MONTH_KEY, "nb", "versions"
    )


def find_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the references to each missing player or tournament, per foreign key column."""
    reference_dfs = []
    for table in ("games", "registrations", "rankings"):
        foreign_keys = [
            struct(
                lit(f"{table}.{column}").alias("relationship"),
                lit(parent).alias("parent"),
                col(column).alias("id"),
            )
            for parent, columns in zip(("tournaments", "players"), ID_COLUMNS[table])
            for column in columns
        ]
        reference_dfs.append(tables[table].select(inline(array(*foreign_keys))))
    references = reduce(DataFrame.unionByName, reference_dfs).filter("id IS NOT NULL")
    counts = references.groupBy("relationship", "parent", "id").agg(
        count("*").alias("nb")
    )
    players = tables["players"].selectExpr("'players' AS parent", "player_id AS id")
    tournaments = tables["tournaments"].selectExpr(
        "'tournaments' AS parent", "tournament_id AS id"
    )
    missing = counts.join(
        players.unionByName(tournaments), ["parent", "id"], "left_anti"
    )
    return missing.selectExpr("relationship", "id AS missing_id", "nb")


def count_row_changes(
    before: DataFrame,
    after: DataFrame,
    expected_rows: int = 0,
    key: str | None = None,
    crowded: Collection = (),
) -> DataFrame:
    """Return one row with the sizes of two table snapshots and the counts of added and removed rows.

    Rows are compared on all columns with null-safe equality, and each extra duplicate counts. The
    remaining arguments only affect performance. If ``expected_rows`` (both snapshots combined) is
    large, rows are shuffled in compressed blocks bucketed by ``key``, the first column by default.
    Rows of the hot keys listed in ``crowded`` are spread across buckets.
    """
    snapshots = before.withColumn("_new", lit(False)).union(
        after.withColumn("_new", lit(True))
    )
    if (
        expected_rows >= _MIN_ROWS_TO_PACK
        and {dtype for _, dtype in snapshots.dtypes} <= packed_rows.PACKABLE_TYPES
    ):
        counts = packed_rows.diff_by_bucket(
            snapshots, key or before.columns[0], expected_rows, crowded
        )
    else:
        counts = snapshots.selectExpr(
            "*", "bigint(NOT _new) AS _before", "bigint(_new) AS _after"
        )
    merged_counts = counts.groupBy(
        *counts.drop("_new", "_before", "_after").columns
    ).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    metrics = {
        "nb_before": "_before",
        "nb_after": "_after",
        "rows_added": "greatest(_after - _before, 0)",
        "rows_removed": "greatest(_before - _after, 0)",
    }
    return merged_counts.selectExpr(
        *[f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items()]
    )


def duplicate_pgn(games: DataFrame) -> DataFrame:
    """Find games whose PGN matches another game's after normalizing whitespace.

    Each PGN is read once, and only the SHA-256 digest of its full text is shuffled. A placeholder
    may account for a third of all games, so the aggregation is salted to avoid skew.
    """
    normalized_pgn = trim(regexp_replace("pgn", r"[ \t\r\n]{2,}|[\t\r\n]", " "))
    digests = materialize(
        games.filter(col("pgn").rlike(r"[^ \t\r\n]")).select(
            "game_id", unhex(sha2(normalized_pgn, 256)).alias("digest")
        )
    )
    salted = digests.withColumn("salt", salt("game_id"))
    digest_window = Window.partitionBy("digest")
    digest_stats = salted.groupBy("digest", "salt").agg(
        F.min(F.min("game_id")).over(digest_window).alias("first_game_id"),
        F.sum(count("*")).over(digest_window).alias("copies"),
    )
    return salted.join(digest_stats.filter("copies > 1"), ["digest", "salt"]).drop(
        "digest", "salt"
    )


def stale_current_ratings(rankings: DataFrame, players: DataFrame) -> DataFrame:
    """Find players whose current rating matches no rating in their latest history month."""
    history = rankings.filter(HAS_MONTH).selectExpr(
        *PLAYER_MONTH_KEY, "rating AS listed"
    )
    monthly = (
        join_known_players(history, players, "rating")
        .groupBy(*PLAYER_MONTH_KEY, "rating")
        .agg(
            F.max("listed").alias("history_rating"),
            bool_or(col("listed").eqNullSafe(col("rating"))).alias("agrees"),
        )
    )
    latest = last_per_key(monthly, ["player_id"], MONTH_KEY)
    return latest.filter("NOT agrees").select(
        "player_id", "rating", *MONTH_KEY, "history_rating"
    )


def orphan_players(
    players: DataFrame, rankings: DataFrame, games: DataFrame
) -> DataFrame:
    """Find players with no history or games; ``deleted`` flags whether they are safe to delete.

    A null player id in a history row or game could refer to any player, so it blocks all deletions.
    """
    history = rankings.select("player_id")
    sides = games.select(explode(array("white_id", "black_id")))
    orphans = players.join(history.union(sides).distinct(), "player_id", "left_anti")
    null_references = history.filter("player_id IS NULL").union(
        games.filter("white_id IS NULL OR black_id IS NULL").select("white_id")
    )
    can_delete = null_references.select(count("*") == 0).scalar()
    return orphans.select("player_id", "name", can_delete.alias("deleted"))
