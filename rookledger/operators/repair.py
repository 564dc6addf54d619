"""Flag rows that violate the documented unique keys, foreign keys and game rules.

Validators return all input rows with a rejection ``reason``, which is null for valid rows. Keys
are prefiltered first, so only rows that may have a violation are shuffled and fully validated.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from rookledger.functions.results import normalize_result
from rookledger.operators import quality, rules
from rookledger.operators.edits import ID_COLUMNS
from rookledger.operators.games import active_player_ids, unpivot_sides
from rookledger.operators.history import MONTH_KEY, PLAYER_MONTH_KEY
from rookledger.operators.keyed import flag_matches
from rookledger.operators.ranking import top_per_group
from rookledger.operators.sieve import (
    build_bloom_filter,
    find_duplicate_keys,
    find_missing_keys,
    split_by_bloom_filters,
)
from rookledger.sources.scratch import materialize

Tables = dict[str, DataFrame]


def judge_registrations(tables: Tables) -> DataFrame:
    """Check that registrations have a known player and tournament. Keep the earliest duplicate."""
    earliest_first = asc_nulls_last("registration_date")
    return _validate_keys(
        tables, "registrations", ["tournament_id", "player_id"], earliest_first
    )


def judge_rankings(tables: Tables) -> DataFrame:
    """Check that history rows have a known player and a month. Keep the highest-rated duplicate."""
    return _validate_keys(
        tables, "rankings", PLAYER_MONTH_KEY, desc_nulls_last("rating")
    )


def validate_games(tables: Tables, registrations: DataFrame) -> DataFrame:
    """Check that games have known ids, no invalid result and two distinct registered players.

    ``registrations`` must already be validated, so their players and tournaments exist. Draw
    notation is normalized in the output. Only the id and result columns go through the checks.
    """
    games = tables["games"].withColumn("result", normalize_result())
    candidates, valid = _prefilter_games(
        games,
        registrations,
        also=reduce(or_, quality.game_violation_conditions().values()),
    )
    projected = candidates.select(
        "game_id", "tournament_id", "white_id", "black_id", "result"
    )
    validated = rules.with_verdict(
        _validate_foreign_keys(tables | {"games": projected}, "games"), registrations
    )
    conditions = quality.game_violation_conditions() | {
        rules.UNREGISTERED: col("verdict") != rules.ACCEPTED
    }
    reasons = materialize(
        get_rejected_rows(_with_rejection_reason(validated, conditions)).select(
            "game_id", "reason"
        )
    )
    return candidates.join(reasons, "game_id", "left").unionByName(
        with_null_reason(valid)
    )


def find_orphan_ids(
    players: DataFrame, rankings: DataFrame, games: DataFrame
) -> DataFrame:
    """Return the ids of players with no history or games."""
    active_ids = rankings.select("player_id").union(active_player_ids(games)).distinct()
    return players.select("player_id").join(active_ids, "player_id", "left_anti")


def purge(validated: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Mark the given players' rows as purged unless they already have a rejection reason."""
    flagged = flag_matches(validated, player_ids, "_purged")
    return _with_rejection_reason(flagged, {"purged": col("_purged")}).drop("_purged")


def with_null_reason(df: DataFrame) -> DataFrame:
    """Add a null ``reason`` column, marking every row as not yet rejected."""
    return df.withColumn("reason", lit(None).cast("string"))


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with no rejection reason, dropping the ``reason`` column."""
    return validated.filter("reason IS NULL").drop("reason")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with a rejection reason."""
    return validated.filter("reason IS NOT NULL")


def find_violations(tables: Tables) -> Tables:
    """Return the violations found by each audit. All results are empty after a repair."""
    games = tables["games"].drop("pgn")
    registrations = tables["registrations"]
    candidates, _ = _prefilter_games(games, registrations)
    validated = rules.with_verdict(candidates, registrations)
    return {
        "keys": quality.find_unique_key_violations(registrations, tables["rankings"]),
        "references": quality.find_foreign_key_violations(tables),
        "game rules": games.filter(
            reduce(or_, quality.game_violation_conditions().values())
        ),
        "registrations": validated.filter(col("verdict") != rules.ACCEPTED),
    }


def _with_rejection_reason(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    reasons = [when(condition, reason) for reason, condition in conditions.items()]
    return df.withColumn("reason", coalesce("reason", *reasons))


def _prefilter_games(
    games: DataFrame, registrations: DataFrame, also: Column | bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split games into those that match ``also`` or may have an unregistered player, and the rest."""
    missing_keys = find_missing_keys(
        unpivot_sides(games), registrations.select("tournament_id", "player_id")
    )
    bloom_filter = materialize(build_bloom_filter(missing_keys))
    filters = [
        (["tournament_id", side], bloom_filter) for side in ("white_id", "black_id")
    ]
    return split_by_bloom_filters(games, *filters, also=also)


def _validate_keys(
    tables: Tables, table: str, key: Sequence[str], order_by: Column
) -> DataFrame:
    """Check foreign keys, then uniqueness. The prefilter selects all rows of a duplicate key."""
    df = tables[table]
    missing_keys = [
        find_missing_keys(df, parent_ids)
        for parent_ids in _get_parent_ids(tables, table).values()
    ]
    filters = [
        (keys.columns, materialize(build_bloom_filter(keys)))
        for keys in (find_duplicate_keys(df, key), *missing_keys)
    ]
    candidates, valid = split_by_bloom_filters(
        df, *filters, also=reduce(or_, map(isnull, key))
    )
    validated = _flag_duplicates(
        _validate_foreign_keys(tables | {table: candidates}, table), key, order_by
    )
    return validated.unionByName(with_null_reason(valid))


def _get_parent_ids(tables: Tables, table: str) -> Tables:
    """Map each foreign key column to its parent table's ids, aliased to that column's name."""
    return {
        column: tables[f"{parent}s"].selectExpr(f"{parent}_id AS {column}")
        for parent, columns in zip(("tournament", "player"), ID_COLUMNS[table])
        for column in columns
    }


def _validate_foreign_keys(tables: Tables, table: str) -> DataFrame:
    df = with_null_reason(tables[table])
    flag_cols = {}
    for column, parent_ids in _get_parent_ids(tables, table).items():
        flag_cols[column] = f"_known_{column}"
        df = flag_matches(df, parent_ids, flag_cols[column])
    required_cols = [*flag_cols, *(MONTH_KEY if table == "rankings" else [])]
    conditions = {
        "null_key": reduce(or_, map(isnull, required_cols)),
        "unknown_parent": ~reduce(and_, map(col, flag_cols.values())),
    }
    return _with_rejection_reason(df, conditions).drop(*flag_cols.values())


def _flag_duplicates(df: DataFrame, key: Sequence[str], order_by: Column) -> DataFrame:
    """Flag all but the first valid row per key as duplicates.

    Rows to keep are selected before the shuffle and joined back by row id to avoid hot-key skew.
    """
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    sort_cols = [order_by, *map(asc_nulls_last, indexed.drop(*key, "reason").columns)]
    retained_ids = top_per_group(get_valid_rows(indexed), key, sort_cols, 1).select(
        "_row"
    )
    flagged = flag_matches(indexed, retained_ids, "_wins")
    df = _with_rejection_reason(flagged, {"duplicate_key": ~col("_wins")})
    return materialize(df.drop("_row", "_wins"))
