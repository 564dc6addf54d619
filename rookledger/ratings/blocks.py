"""Executor-side functions for the per-game Elo replay; see ``per_game``."""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from rookledger.functions.elo import K_FACTOR, LOG_ODDS_PER_POINT

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAME_RATINGS_SCHEMA = "submission_id long, white_id long, black_id long, white_rating double, black_rating double"
OUTCOMES_SCHEMA = (
    "block long, player_id long, circle long, members long, traced boolean, "
    "start double, end double, alone double, together double, shares array<double>"
)

# Minimum size, and fraction of remaining games, for a vectorised batch of games with no shared
# players. Below that, as with a very active player's chain of games, a scalar loop is faster.
_MIN_WAVE, _MIN_WAVE_SHARE = 32, 0.01

# The Elo curve is roughly linear over this many points. Extrapolating further would overshoot.
_LINEAR_RANGE = 150


def game_ratings(games: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Return a block's games with both players' post-game ratings."""
    games = games.sort_values("submission_id")
    white, black, _ = _replay_block(games, starts)[0]
    return games.assign(white_rating=white, black_rating=black).drop(
        columns=["block", "score"]
    )


def outcomes(games: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """Compute each player's end-of-block rating and its sensitivity to starting rating errors.

    ``together`` is the sensitivity to an error shared by the player's whole cluster (``circle``),
    and ``alone`` to the player's error relative to the cluster. For ``traced`` players, ``shares``
    holds the sensitivity to each cluster member who plays in the block, ordered by player id.
    """
    games = games.sort_values("submission_id")
    starts = starts.sort_values("player_id")
    (_, _, transfer_rate), (end, player_sensitivity, cluster_sensitivity) = (
        _replay_block(games, starts)
    )
    gradients = _compute_jacobians(
        games.assign(passed_on=transfer_rate), starts[starts.traced]
    )
    gradient_col = pd.Series(
        [*map(gradients.get, starts.player_id)], starts.index, object
    )
    return starts.assign(
        end=end,
        alone=player_sensitivity,
        together=cluster_sensitivity,
        shares=gradient_col,
    )


def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add a corrected starting rating, ``better``, to outcomes sorted by circle, block and player.

    This is a first-order estimate of the player's final rating in their previous block, given that
    block's corrected starting ratings. Only one block of a cluster is held in memory at a time.
    """
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, cluster_rows in groupby(rows, lambda row: row.circle):
        end_ratings = {}
        for _, block_rows in groupby(cluster_rows, lambda row: row.block):
            block = pd.DataFrame(block_rows)
            corrected = np.array([*map(end_ratings.get, block.player_id, block.start)])
            error = np.clip(
                corrected - block.start.to_numpy(), -_LINEAR_RANGE, _LINEAR_RANGE
            )
            end_ratings.update(
                zip(block.player_id, block.end + np.stack(block.shares) @ error)
            )
            yield block.assign(better=corrected)


def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``carried`` with a prefix scan: ``carried[i] = term[i] + factor[i] * carried[i - 1]``."""
    last_value = 0.0
    for batch in batches:
        factor, value = (batch[name].to_numpy(copy=True) for name in ("factor", "term"))
        value[:1] += factor[:1] * last_value
        for offset in 2 ** np.arange(len(batch).bit_length()):
            value[offset:] += factor[offset:] * value[:-offset]
            factor[offset:] = factor[offset:] * factor[:-offset]
        last_value = value[-1] if len(value) else last_value
        yield batch.assign(carried=value)


def _compute_jacobians(
    games: pd.DataFrame, traced: pd.DataFrame
) -> dict[int, np.ndarray]:
    """Return the gradient of each final rating with respect to its cluster's starting ratings."""
    cluster_by_player = dict(zip(traced.player_id, traced.circle))
    gradients = {}
    for _, member_ids in traced.groupby("circle").player_id:
        gradients.update(zip(member_ids, np.eye(len(member_ids))))
    traced_games = games[
        games.white_id.isin(traced.player_id) | games.black_id.isin(traced.player_id)
    ]
    for white, black, transfer_rate in zip(
        traced_games.white_id, traced_games.black_id, traced_games.passed_on
    ):
        if cluster_by_player.get(white) == cluster_by_player.get(black):
            delta = transfer_rate * (gradients[black] - gradients[white])
            gradients[white] += delta
            gradients[black] -= delta
        else:
            for player in filter(gradients.__contains__, (white, black)):
                gradients[player] *= 1 - transfer_rate
    return gradients


def _replay_block(games: pd.DataFrame, starts: pd.DataFrame) -> tuple[np.ndarray, list]:
    """Replay a block. Returns the ``_rate_games`` output per game and each player's final state."""
    player_index = pd.Index(starts.player_id)
    white = player_index.get_indexer(games.white_id)
    black = player_index.get_indexer(games.black_id)
    cluster_ids = starts.circle.to_numpy()
    cluster_sizes = starts.members.to_numpy()
    same_cluster = (cluster_ids[white] == cluster_ids[black]).astype(float)
    # Errors are negatively correlated in a small cluster: overrated players face underrated ones.
    decay_scale = 1 + same_cluster / np.maximum(cluster_sizes[white] - 1, 1)
    game_arrays = white, black, games.score.to_numpy(), same_cluster, decay_scale

    state = [
        starts.start.to_numpy(copy=True),
        np.ones(len(starts)),
        np.ones(len(starts)),
    ]
    results, pending = np.empty((3, len(games))), np.arange(len(games))
    while True:
        next_game = np.full(len(starts), len(games))
        for side in (white, black):
            np.minimum.at(next_game, side[pending], pending)
        ready = (next_game[white[pending]] == pending) & (
            next_game[black[pending]] == pending
        )
        if ready.sum() < max(_MIN_WAVE, _MIN_WAVE_SHARE * len(pending)):
            break
        batch, pending = pending[ready], pending[~ready]
        results[:, batch] = _rate_games(
            state, np.tanh, *(array[batch] for array in game_arrays)
        )

    state = [values.tolist() for values in state]
    pending_games = zip(*(array[pending].tolist() for array in game_arrays))
    results[:, pending] = np.reshape(
        [_rate_games(state, math.tanh, *game) for game in pending_games], (-1, 3)
    ).T
    return results, state


def _rate_games(
    state: list, tanh: Callable, white, black, score, same_cluster, decay_scale
) -> tuple:
    """Update ``state`` in place for one game, or for arrays of games with no shared players.

    Returns both new ratings and the fraction of each player's error transferred to the opponent.
    """
    rating, player_sensitivity, cluster_sensitivity = state
    # Compute the Elo expected score with tanh to avoid overflow.
    expected = 0.5 + 0.5 * tanh(
        0.5 * LOG_ODDS_PER_POINT * (rating[white] - rating[black])
    )
    delta = K_FACTOR * (score - expected)
    rating[white] += delta
    rating[black] -= delta

    transfer_rate = K_FACTOR * LOG_ODDS_PER_POINT * expected * (1 - expected)
    player_sensitivity[white] *= 1 - transfer_rate * decay_scale
    player_sensitivity[black] *= 1 - transfer_rate * decay_scale
    prev_white = cluster_sensitivity[white]
    prev_black = cluster_sensitivity[black]
    cluster_sensitivity[white] += transfer_rate * (
        same_cluster * prev_black - prev_white
    )
    cluster_sensitivity[black] += transfer_rate * (
        same_cluster * prev_white - prev_black
    )
    return rating[white], rating[black], transfer_rate
