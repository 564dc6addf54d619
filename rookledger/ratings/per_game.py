"""Update ratings after every game, in submission order.

Each game depends on the ratings produced by its players' previous games. One very active account
links a third of all games into a single dependency chain, so the work cannot be partitioned by
player or player group. It is partitioned by time instead, using the parareal method (Lions, Maday
and Turinici, 2001):

1. Split the games into blocks and replay them in parallel, each from an estimate of its players'
   starting ratings. Skip blocks whose estimates have converged.
2. Propagate each player's error across blocks, minus the part their games transfer to opponents.
3. Assign players who mostly play each other to a group (the ``circle`` column) of any size. Games
   conserve the sum of ratings, so error transferred between members stays in the group. Propagate
   it as one sum per group and redistribute it to all members; otherwise it would advance by only
   one block per pass.
4. A single sum cannot model very active clubs that rarely play each other. So group players with
   many games whenever any games connect them, and trace their errors from member to member
   through each block's linearised update.

These steps repeat until the estimates converge, at which point they match a sequential replay. Each
pass makes at least one more block exact. Ten to twenty passes suffice for any number of blocks,
unless very active players form weakly connected clusters with too many members to trace.
"""

import logging
import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    greatest,
    lag,
    least,
    max_by,
    when,
    zeroifnull,
)

from rookledger.functions.results import is_ratable, white_score
from rookledger.operators.components import connected_components
from rookledger.operators.games import unpivot_sides, by_colour
from rookledger.operators.keyed import join_known_players, build_id_filter, skew_join
from rookledger.operators.ranking import number_rows
from rookledger.operators.rules import ACCEPTED, with_verdict
from rookledger.ratings import blocks
from rookledger.sources.scratch import ScratchTable, materialize

_log = logging.getLogger(__name__)

# The default block size targets one block per core, clamped to this range of games.
MIN_BLOCK, MAX_BLOCK = 500, 25_000

# An estimate has converged when it changes by at most this many rating points.
CONVERGENCE_TOLERANCE = 1e-9

# Two players are grouped if their head-to-head game count is at least this fraction of each
# player's count against their most frequent opponent.
_CLOSE_SHARE = 0.25

# Tracing requires a minimum average game count per member. A group's update matrix is quadratic in
# its size, so it is capped at 2 MB per block and at a fixed number of entries per game in a block.
_LONG_CAREER = 100
MAX_TRACED_MEMBERS = 512
_NUMBERS_PER_GAME = 32

# Frequent players form their own group only if at least this fraction of their games is within it.
_CLOSED_SHARE = 0.8

_START_COLUMNS = ["block", "player_id", "circle", "members", "traced", "start"]


def replay_games(
    submissions: DataFrame,
    registrations: DataFrame,
    players: DataFrame,
    games_per_block: int | None = None,
    progress: Callable[[int], None] = partial(_log.info, "%d blocks have not settled"),
) -> DataFrame:
    """Return both post-game ratings for each finished game between rated, registered players.

    After each pass, ``progress`` is called with the number of blocks to replay in the next pass.
    """
    rated_players = players.where("rating IS NOT NULL")
    ratable_games = _get_ratable_games(submissions, registrations, rated_players)
    numbered = materialize(number_rows(ratable_games, ["submission_id"], "n"))
    if games_per_block is None:
        games_per_core = (
            numbered.count() / players.sparkSession.sparkContext.defaultParallelism
        )
        games_per_block = min(max(MIN_BLOCK, math.ceil(games_per_core)), MAX_BLOCK)
    games = numbered.withColumn("block", expr(f"(n - 1) div {games_per_block}")).drop(
        "n"
    )

    block_players = unpivot_sides(games).select("block", "player_id").distinct()
    stored_ratings = rated_players.selectExpr("player_id", "double(rating) AS start")
    max_traced_size = min(
        MAX_TRACED_MEMBERS, math.isqrt(_NUMBERS_PER_GAME * games_per_block)
    )
    player_groups = _assign_player_groups(games, max_traced_size).join(
        stored_ratings, "player_id"
    )
    initial_starts = join_known_players(
        block_players, player_groups, "circle", "members", "traced", "start"
    )
    estimates = _refine_start_ratings(_compute_outcomes(games, initial_starts))
    while True:
        unconverged = estimates.rows.where("moving")
        progress(remaining_blocks := unconverged.select("block").distinct().count())
        if not remaining_blocks:
            break
        pending_games = games.transform(build_id_filter(unconverged.select("block")))
        replayed = _compute_outcomes(
            pending_games, unconverged.withColumn("start", col("better"))
        )
        converged = estimates.rows.where("NOT moving").select(*replayed.columns)
        previous_estimates = estimates
        estimates = _refine_start_ratings(replayed.union(converged))
        previous_estimates.discard()
    start_ratings = estimates.rows.withColumn("start", col("better"))
    return _cogroup_by_block(games, start_ratings).applyInPandas(
        blocks.game_ratings, blocks.GAME_RATINGS_SCHEMA
    )


def final_ratings(game_ratings: DataFrame, players: DataFrame) -> DataFrame:
    """Return each player's rating after their last rated game, defaulting to the stored rating."""
    latest_rating = max_by(by_colour("white_rating", "black_rating"), "submission_id")
    latest_by_player = (
        unpivot_sides(game_ratings)
        .groupBy("player_id")
        .agg(latest_rating.alias("after"))
    )
    return players.join(latest_by_player, "player_id", "left").select(
        "player_id", coalesce("after", "rating").alias("rating")
    )


def _get_ratable_games(
    submissions: DataFrame, registrations: DataFrame, rated_players: DataFrame
) -> DataFrame:
    finished = submissions.where(is_ratable()).select(
        "submission_id",
        "tournament_id",
        "white_id",
        "black_id",
        white_score().alias("score"),
    )
    validated = with_verdict(
        finished.distinct(), join_known_players(registrations, rated_players)
    )
    return validated.where(col("verdict") == ACCEPTED).drop("tournament_id", "verdict")


def _assign_player_groups(games: DataFrame, max_traced_size: int) -> DataFrame:
    """Return each player's group ID (``circle``), group size (``members``) and ``traced`` flag."""
    opponent_counts = unpivot_sides(games).groupBy("player_id", "opponent_id").count()
    player_stats = opponent_counts.groupBy("player_id").agg(
        F.max("count").alias("most"), F.sum("count").alias("nb")
    )
    player_stats = materialize(player_stats)
    pairs = skew_join(opponent_counts, player_stats, ["player_id"]).groupBy(
        least("player_id", "opponent_id").alias("a"),
        greatest("player_id", "opponent_id").alias("b"),
    )
    is_close_pair = every(col("count") >= _CLOSE_SHARE * col("most")).alias("close")
    both_frequent = every(col("nb") >= _LONG_CAREER).alias("busy")
    pair_stats = pairs.agg(is_close_pair, both_frequent, F.sum("count").alias("sides"))
    edges = materialize(pair_stats.where("close OR busy"))

    def build_groups(selected_edges: DataFrame) -> DataFrame:
        components = connected_components(selected_edges).toDF("player_id", "circle")
        is_traced = count("*").between(3, max_traced_size) & (avg("nb") >= _LONG_CAREER)
        grouped = components.join(player_stats, "player_id").groupBy("circle")
        group_stats = grouped.agg(
            count("*").alias("members"),
            is_traced.alias("traced"),
            F.sum("nb").alias("all_sides"),
        )
        return skew_join(components, group_stats, ["circle"])

    frequent_groups = materialize(build_groups(edges.where("busy")).where("traced"))
    other_edges = edges
    internal_edges = skew_join(
        edges.where("busy"), frequent_groups.withColumnRenamed("player_id", "a"), ["a"]
    )
    internal_share = (F.sum("sides") / F.max("all_sides")).alias("share")
    closed_groups = (
        internal_edges.groupBy("circle")
        .agg(internal_share)
        .where(col("share") >= _CLOSED_SHARE)
    )
    frequent_groups = materialize(
        frequent_groups.join(closed_groups, "circle", "left_semi")
    )
    for endpoint in "ab":
        other_edges = skew_join(
            other_edges,
            frequent_groups.selectExpr(f"player_id AS {endpoint}"),
            [endpoint],
            "left_anti",
        )
    groups = frequent_groups.unionByName(build_groups(other_edges.where("close")))
    return player_stats.join(groups, "player_id", "left").selectExpr(
        "player_id",
        "coalesce(circle, player_id) AS circle",
        "coalesce(members, 1) AS members",
        "coalesce(traced, false) AS traced",
    )


def _cogroup_by_block(games: DataFrame, start_ratings: DataFrame):
    return games.groupBy("block").cogroup(
        start_ratings.select(*_START_COLUMNS).groupBy("block")
    )


def _compute_outcomes(games: DataFrame, start_ratings: DataFrame) -> DataFrame:
    # Re-alias the key to avoid an ambiguous reference, as both inputs may share the same lineage.
    start_ratings = start_ratings.withColumn("block", col("block"))
    return _cogroup_by_block(games, start_ratings).applyInPandas(
        blocks.outcomes, blocks.OUTCOMES_SCHEMA
    )


def _refine_start_ratings(outcomes: DataFrame) -> ScratchTable:
    """Add a corrected start rating (``better``) and flag unconverged blocks (``moving``)."""
    player_window = Window.partitionBy("player_id").orderBy("block")
    residual = lag("end").over(player_window) - col("start")
    propagated = _with_linear_recurrence(
        outcomes.withColumn("debut", residual.isNull()),
        "player_id",
        lag("alone").over(player_window),
        residual,
    )
    player_errors = ScratchTable(propagated.withColumnRenamed("carried", "error"))

    group_error = when(col("debut"), 0).otherwise(col("level"))
    untraced, traced = (
        player_errors.rows.where(condition) for condition in ("NOT traced", "traced")
    )
    corrected = untraced.join(
        _compute_group_errors(untraced), ["block", "circle"]
    ).select(
        *outcomes.columns, (col("start") + col("error") + group_error).alias("better")
    )
    partitioned = traced.select(*outcomes.columns).repartition("circle")
    sorted_outcomes = partitioned.sortWithinPartitions("circle", "block", "player_id")
    corrected = corrected.union(
        sorted_outcomes.mapInPandas(blocks.trace, corrected.schema)
    )
    max_change = F.max(F.abs(col("better") - col("start"))).over(
        Window.partitionBy("block")
    )
    estimates = ScratchTable(
        corrected.withColumn("moving", max_change > CONVERGENCE_TOLERANCE)
    )
    player_errors.discard()
    return estimates


def _compute_group_errors(player_errors: DataFrame) -> DataFrame:
    """Return the per-member error received from the rest of the group at each block's start."""
    totals = player_errors.groupBy("circle", "block").agg(
        F.sum(expr("(together - alone) * error")).alias("handed_on"),
        F.sum(1 - col("together")).alias("leaked"),
        count_if("debut").alias("debuts"),
    )
    group_window = Window.partitionBy("circle").orderBy("block")
    totals = totals.withColumn("active", F.sum("debuts").over(group_window))
    retention = lag(1 - col("leaked") / col("active")).over(group_window)
    propagated = _with_linear_recurrence(
        totals, "circle", retention, lag("handed_on").over(group_window)
    )
    return propagated.selectExpr(
        "block", "circle", "try_divide(carried, active - debuts) AS level"
    )


def _with_linear_recurrence(
    df: DataFrame, key: str, factor: Column, term: Column
) -> DataFrame:
    """Add a ``carried`` column: ``term + factor * previous carried``, per key in block order.

    ``factor`` and ``term`` must be window expressions partitioned by ``key``, since this relies on
    their shuffle to co-locate each key's rows. Both are null in the key's first block.
    """
    coefficients = df.withColumns(
        {"factor": zeroifnull(factor), "term": zeroifnull(term)}
    )
    schema = coefficients.withColumn("carried", col("term")).schema
    result = coefficients.sortWithinPartitions(key, "block").mapInPandas(
        blocks.carry, schema
    )
    return result.drop("factor", "term")
