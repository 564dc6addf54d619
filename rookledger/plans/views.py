"""Named views that analysts query with SQL."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from threading import Lock, RLock
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators import games, history, players, standings
from rookledger.operators.quality import count_row_changes
from rookledger.plans import maintenance
from rookledger.session import run_concurrently
from rookledger.sources.database import Database, post_commit_hooks
from rookledger.sources.scratch import cleaning_up, materialize

# Maximum number of skewed players whose month pairs are compared across multiple tasks.
_SPREAD_CAREERS = 1_000


class _PublishedView(NamedTuple):
    """A view's source metadata and the semantic hash that identifies its query plan."""

    folder: str
    version: int
    paths: list[list[str]]
    as_of: datetime
    plan_hash: int


@dataclass
class _SessionViews:
    """Registry of a session's managed views. Commits in other threads also refresh them."""

    records: dict[str, _PublishedView] = field(default_factory=dict)
    lock: RLock = field(default_factory=RLock)


_sessions: WeakKeyDictionary[SparkSession, _SessionViews] = WeakKeyDictionary()
_sessions_lock = Lock()


def _get_view_definitions(
    as_of: datetime,
) -> dict[str, tuple[list[str], Callable[..., DataFrame]]]:
    """Map each view name to its source tables and builder function."""
    player_tables = ["players"]
    game_tables = ["games", "players"]
    rating_tables = ["rankings", "players"]
    return {
        "v_top_blitz": (
            player_tables,
            lambda df: players.get_speed_leaderboard(df, "elo_blitz"),
        ),
        "v_top_rapid": (
            player_tables,
            lambda df: players.get_speed_leaderboard(df, "elo_rapid"),
        ),
        "v_country_avg": (player_tables, players.country_average),
        "v_player_score": (
            game_tables,
            partial(games.player_score, scan_per_colour=True),
        ),
        "v_perf_tournament": (game_tables, standings.tournament_performance),
        "v_rankings_latest": (["rankings"], history.latest_rankings),
        "v_rating_diff": (rating_tables, partial(history.rating_diff, lazy=True)),
        "v_rank_diff": (rating_tables, _build_rank_diff),
        "v_tournament_standings": (
            game_tables,
            partial(standings.tournament_standings, lazy=True),
        ),
        "v_h2h_summary": (["games"], partial(games.head_to_head, scan_per_colour=True)),
        "v_yearly_progress": (["rankings"], history.yearly_progress),
        "v_country_top": (player_tables, players.country_leaders),
        "v_recent_form": (["games"], partial(games.recent_form, scan_per_colour=True)),
        "v_age_bucket": (player_tables, lambda df: players.age_buckets(df, as_of)),
    }


def publish_views(
    db: Database,
    as_of: datetime = DEFAULT_AS_OF,
    only: Collection[str] | None = None,
    replace: bool = False,
) -> list[str]:
    """Register all views, or those in ``only``, as temporary views. Returns their names.

    A user-defined view with the same name is preserved unless ``replace`` is set. Managed views
    read the database they were last published for and are refreshed when any session in this
    process commits to it; see ``lookups.DatabaseReader`` for other processes. They are evaluated
    at query time and do not depend on scratch tables.
    """
    views = {
        name: view
        for name, view in _get_view_definitions(as_of).items()
        if only is None or name in only
    }
    registry = _get_session_views(db.spark)
    with registry.lock:
        for name, (tables, build) in views.items():
            if (
                replace
                or not db.spark.catalog.tableExists(name)
                or _is_managed_view(db.spark, name)
            ):
                build(*db.tables(*tables)).createOrReplaceTempView(name)
                paths, plan_hash = [*map(db.paths_of, tables)], db.spark.table(
                    name
                ).semanticHash()
                registry.records[name] = _PublishedView(
                    db.folder.path, db.version, paths, as_of, plan_hash
                )
    return list(views)


def refresh_views(db: Database) -> None:
    """Rebuild the session's managed views of this database whose source tables have changed."""
    registry = _get_session_views(db.spark)
    with registry.lock:
        for name, record in list(registry.records.items()):
            if record.folder == db.folder.path and record.version < db.version:
                tables, _ = _get_view_definitions(record.as_of)[name]
                if record.paths != [*map(db.paths_of, tables)] and _is_managed_view(
                    db.spark, name
                ):
                    publish_views(db, record.as_of, only=[name], replace=True)


def register_views(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    replace: bool = False,
) -> DataFrame:
    """Publish all 14 views over the stored tables and return their row counts.

    A user-defined view with the same name is preserved and counted unless ``replace`` is set.
    """
    names = publish_views(Database(spark, data_dir), as_of, replace=replace)
    count_queries = [
        f"SELECT '{name}' AS view_name, count(*) AS nb FROM {name}" for name in names
    ]
    return spark.sql(" UNION ALL ".join(count_queries))


def live_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Record games, upsert players and cascade deletes, then count the row changes in each view.

    Views are published once and refreshed by the three commits. An updated row counts as both added
    and removed. Commits retain old files, so the earlier snapshot does not need to be copied.
    """
    db = Database.for_output(spark, output_dir, data_dir)
    before = {name: spark.table(name) for name in publish_views(db, as_of)}
    with cleaning_up():
        maintenance.record_games(spark, data_dir, db.folder.path, as_of)
        maintenance.upsert_players(spark, data_dir, db.folder.path)
        maintenance.cascade_delete(spark, data_dir, db.folder.path, as_of)
    sizes, skewed_ids = _estimate_view_sizes(Database(spark, db.folder.path), as_of)

    def diff_view(name: str) -> DataFrame:
        skew_args = (
            ("player_id", skewed_ids)
            if ("player_id", "bigint") in before[name].dtypes
            else ()
        )
        changes = count_row_changes(
            before[name], spark.table(name), 2 * sizes[name], *skew_args
        )
        return materialize(changes.selectExpr(f"'{name}' AS view_name", "*"))

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(diff_view, name) for name in before]),
    )


def _estimate_view_sizes(
    db: Database, as_of: datetime
) -> tuple[dict[str, int], list[int]]:
    """Return each view's estimated maximum row count and the most skewed player ids."""
    counts = {
        table: db.table(table).count() for table in ("players", "games", "rankings")
    }
    sizes = {
        name: counts[tables[0]]
        for name, (tables, _) in _get_view_definitions(as_of).items()
    }
    history_counts = db.table("rankings").groupBy("player_id").count().dropna()
    (pair_count,) = history_counts.selectExpr(
        "zeroifnull(sum(count * count div 2))"
    ).head()
    skewed = history_counts.filter(
        col("count") > history.PLAYER_SKEW_THRESHOLD
    ).orderBy(desc("count"))
    sizes["v_rating_diff"] = min(
        pair_count, counts["rankings"] * history.PLAYER_SKEW_THRESHOLD // 2
    )
    return sizes, [row.player_id for row in skewed.take(_SPREAD_CAREERS)]


def _build_rank_diff(rankings: DataFrame, stored: DataFrame) -> DataFrame:
    ranked = history.compute_monthly_ranks(rankings, stored, lazy=True)
    return history.rank_diff(ranked, stored, rankings=rankings, lazy=True)


def _get_session_views(spark: SparkSession) -> _SessionViews:
    with _sessions_lock:
        return _sessions.setdefault(spark, _SessionViews())


def _is_managed_view(spark: SparkSession, name: str) -> bool:
    record = _get_session_views(spark).records.get(name)
    exists = record is not None and spark.catalog.tableExists(name)
    return exists and spark.table(name).semanticHash() == record.plan_hash


def _refresh_on_commit(db: Database) -> None:
    with _sessions_lock:
        sessions = list(_sessions.items())
    for spark, registry in sessions:
        references_db = db.folder.path in [
            record.folder for record in list(registry.records.values())
        ]
        if references_db and spark.sparkContext is db.spark.sparkContext:
            refresh_views(Database(spark, db.folder.path))


post_commit_hooks.append(_refresh_on_commit)
