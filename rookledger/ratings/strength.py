"""Fit player strengths so that each player's expected score equals their actual score.

As a prior, each player gets ten virtual draws against their own stored rating. This keeps strengths
finite for perfect scores and makes the solution unique: it maximises a concave Bradley-Terry
log-likelihood, whose gradient is each player's actual minus expected score (``surplus``).

The solver is compact-form L-BFGS (Byrd, Nocedal and Schnabel, 1994), preconditioned by each
player's curvature. Pairings and players are partitioned into blocks once and cached. Each pass
shuffles only the ratings that each pairing block needs and the partial sums it returns. Only a few
dozen dot products per block are sent to the driver.
"""

import logging
import math
import pickle
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from rookledger.functions.elo import STARTING_RATING
from rookledger.ratings import strength_blocks as task
from rookledger.ratings.pairings import aggregate_pairings
from rookledger.sources.scratch import ScratchTable, cleaning_up

_log = logging.getLogger(__name__)

# Approximate maximum games per block, and the minimum when splitting only to increase parallelism.
_MOST_GAMES, _FEWEST_GAMES = 2_000_000, 50_000

# One player's L-BFGS history uses as much memory as this many games.
_GAMES_PER_PLAYER = 4

# Checkpoint player state at this interval so a lost partition is not recomputed from pass one.
_PASSES_PER_CHECKPOINT = 10

_PAYLOAD_SCHEMA = "block bigint, parcel binary"
_STRENGTH_SCHEMA = "player_id bigint, nb bigint, score double, strength double"


def strength_from_results(
    games: DataFrame,
    players: DataFrame,
    tolerance: float = 0.001,
    max_passes: int = 1_000,
    blocks: int | None = None,
) -> DataFrame:
    """Return each player's game count, score and strength, fitted to a relative ``tolerance``.

    ``blocks`` is the number of partitions. By default it is derived from the input row counts.
    """
    spark = games.sparkSession
    num_games = games.count()
    blocks = blocks or _choose_num_blocks(
        spark, num_games + _GAMES_PER_PLAYER * players.count()
    )
    prior_ratings = players.filter("player_id IS NOT NULL").select(
        task.assign_player_block(col("player_id"), blocks).alias("block"),
        "player_id",
        coalesce("rating", lit(STARTING_RATING)).alias("anchor"),
    )

    with cleaning_up() as scope, ExitStack() as cache_cleanup:

        def persist_scoped(rdd: RDD) -> RDD:
            cache_cleanup.callback(rdd.unpersist)
            return rdd.persist(StorageLevel.MEMORY_AND_DISK)

        partitioned = _partition_by_block(
            aggregate_pairings(games, _assign_game_block(games, num_games, blocks)),
            blocks,
        )
        build_index = partial(task.index_pairings, blocks=blocks)
        pairs = persist_scoped(partitioned.groupByKey(blocks).mapValues(build_index))
        player_inputs = _join_messages(
            pairs.flatMap(task.requests), _partition_by_block(prior_ratings, blocks)
        )
        previous_state = persist_scoped(player_inputs.mapValues(task.start))
        state, checkpoint = (
            persist_scoped(_evaluate(previous_state, pairs, "nb", "score")),
            None,
        )
        for pass_no in range(1, max_passes + 1):
            products = _Products.of(state, tolerance)
            previous_state.unpersist()
            _log.info(
                "pass %d: %d strengths have not settled", pass_no, products.unsettled
            )
            if not products.unsettled:
                result = spark.createDataFrame(
                    state.values().flatMap(task.strengths), _STRENGTH_SCHEMA
                )
                return scope.keep(ScratchTable(result)).rows
            previous_state = state
            if pass_no % _PASSES_PER_CHECKPOINT == 0:
                payloads = spark.createDataFrame(
                    state.mapValues(pickle.dumps), _PAYLOAD_SCHEMA
                )
                previous_checkpoint, checkpoint = checkpoint, ScratchTable(payloads)
                state = _deserialize_blocks(checkpoint.rows, blocks)
                if previous_checkpoint:
                    previous_checkpoint.discard()
            state = persist_scoped(_evaluate(state.mapValues(products.move()), pairs))
    raise RuntimeError(f"strengths have not settled after {max_passes} passes")


@dataclass
class _Products:
    """L-BFGS dot products summed over all players, and the number of unconverged players.

    Both matrices have one row per history entry, one column per gradient decrease (``falls``),
    and a final column for the current gradient (``surplus``).
    """

    with_steps: np.ndarray
    with_scaled_falls: np.ndarray
    unsettled: int

    @classmethod
    def of(cls, state: RDD, tolerance: float) -> "_Products":
        shape = 2, task.HISTORY_SIZE, task.HISTORY_SIZE + 1
        block_products = state.values().map(partial(task.products, tolerance=tolerance))
        *values, num_unconverged = block_products.fold(
            np.zeros(math.prod(shape) + 1), np.add
        )
        return cls(*np.reshape(values, shape), int(num_unconverged))

    @property
    def overshoot(self) -> float:
        """Secant estimate of the fraction of the last step beyond the maximum in its direction."""
        slope_decrease, slope = self.with_steps[-1, -2:]
        return min(-slope / slope_decrease, 0.9) if slope_decrease > 0 else 0.0

    @property
    def overshot(self) -> bool:
        """Whether the last step overshot the maximum enough to require backtracking."""
        return self.overshoot > 1 / 3

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Solve for the weights of the past gradient decreases and steps in the next step."""
        grad_weights, step_weights = np.zeros((2, task.HISTORY_SIZE))
        valid_idx = np.flatnonzero(
            np.diag(self.with_steps) > 1e-6 * np.abs(self.with_steps[:, -1])
        )
        upper = np.triu(self.with_steps[np.ix_(valid_idx, valid_idx)])
        grad_weights[valid_idx] = np.linalg.solve(upper, self.with_steps[valid_idx, -1])
        residual = self.with_scaled_falls[valid_idx] @ np.r_[-grad_weights, 1]
        step_weights[valid_idx] = np.linalg.solve(
            upper.T, np.diag(upper) * grad_weights[valid_idx] - residual
        )
        return grad_weights, step_weights

    def move(self) -> partial:
        """Return the update function for each player block: backtrack or take an L-BFGS step."""
        if self.overshot:
            return partial(task.retreat, share=self.overshoot)
        grad_weights, step_weights = self.weights()
        return partial(task.advance, of_falls=grad_weights, of_steps=step_weights)


def _choose_num_blocks(spark: SparkSession, size: int) -> int:
    parallelism = min(spark.sparkContext.defaultParallelism, size // _FEWEST_GAMES)
    return max(math.ceil(size / _MOST_GAMES), parallelism, 1)


def _assign_game_block(games: DataFrame, num_games: int, blocks: int) -> Column:
    """Hash games to blocks by tournament, so one copy of a player's rating serves all its games.

    Tournaments larger than a sixteenth of a block, and games without a tournament, are hashed by
    pairing instead. This avoids skew from both large leagues and very active accounts.
    """
    tournament_sizes = games.groupBy("tournament_id").count().dropna()
    skewed_ids = [
        row[0]
        for row in tournament_sizes.filter(
            col("count") > num_games / (16 * blocks)
        ).collect()
    ]
    pair_key = least("white_id", "black_id"), greatest("white_id", "black_id")
    use_pair_key = isnull("tournament_id") | col("tournament_id").isin(skewed_ids)
    key_hash = when(use_pair_key, xxhash64(*pair_key)).otherwise(
        xxhash64("tournament_id")
    )
    return pmod(key_hash, lit(blocks)).alias("block")


def _partition_by_block(df: DataFrame, blocks: int) -> RDD:
    """Convert ``df`` to an RDD of column-array chunks, keyed and partitioned by ``block``."""
    return _deserialize_blocks(df.mapInArrow(task.parcels, _PAYLOAD_SCHEMA), blocks)


def _deserialize_blocks(payloads: DataFrame, blocks: int) -> RDD:
    return payloads.rdd.mapValues(pickle.loads).partitionBy(blocks)


def _join_messages(messages: RDD, receivers: RDD) -> RDD:
    """Cogroup each block of ``receivers`` with its messages, shuffling only the messages."""
    blocks = receivers.getNumPartitions()
    return receivers.cogroup(messages.partitionBy(blocks), blocks)


def _evaluate(state: RDD, pairs: RDD, *extra_metrics: str) -> RDD:
    """Compute each player's gradient, curvature and ``extra_metrics`` at the current ratings."""
    names = "surplus", "variance", *extra_metrics
    partial_sums = _join_messages(state.flatMap(task.ratings), pairs).flatMap(
        partial(task.sums, names=names)
    )
    return _join_messages(partial_sums, state).mapValues(
        partial(task.evaluate, names=names)
    )
