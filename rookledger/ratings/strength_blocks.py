"""What a task of ``strength`` does with one block of players or of pairings.

A block is a dict of arrays. Cached blocks may be computed again, so none is changed in place, and
no position in a message depends on the order in which rows arrived.
"""

import pickle
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from rookledger.functions.elo import LOG_ODDS_PER_POINT, SCALE

# These functions travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRIOR_DRAWS = 10

# The last few steps are remembered, oldest first, with the fall in surplus that each brought.
HISTORY_SIZE = 4

_BATCHES_PER_CHUNK = 50
_HASH_PRIME = 1_000_003


def assign_player_block(ids, blocks: int):
    """The block of each player, for a column or an array of ids. Evenly spaced ids spread too."""
    return (ids % _HASH_PRIME + _HASH_PRIME) % _HASH_PRIME % blocks


def parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather the other columns by ``block``, a bounded lot of rows at a time."""
    while lot := list(islice(batches, _BATCHES_PER_CHUNK)):
        table = pa.Table.from_batches(lot)
        columns = {name: table[name].to_numpy() for name in table.column_names}
        for block, rows in _group_indices_by_key(columns.pop("block")).items():
            parcel = pickle.dumps(
                {name: values[rows] for name, values in columns.items()}
            )
            yield pa.RecordBatch.from_pydict({"block": [block], "parcel": [parcel]})


def index_pairings(received: Iterable[dict], blocks: int) -> dict:
    """Pairings whose sides are positions in ``ids``, and the positions that each home fills."""
    sides = np.r_[
        _concat_column(received, "white_id"), _concat_column(received, "black_id")
    ]
    ids, positions = np.unique(sides, return_inverse=True)
    return {
        "ids": ids,
        "homes": _group_indices_by_key(assign_player_block(ids, blocks)),
        "sides": positions.astype(np.int32).reshape(2, -1),
        "nb": _concat_column(received, "nb"),
        "score": _concat_column(received, "score"),
    }


def requests(keyed: tuple[int, dict]) -> Iterator[tuple]:
    """Tell each home whose ratings a block of pairings needs."""
    block, pairs = keyed
    for home, positions in pairs["homes"].items():
        yield home, (block, pairs["ids"][positions])


def start(grouped: tuple) -> dict:
    """Players at their anchors, and their ``routes``. Unknown ids lead past the last player."""
    received, asked = grouped
    listed = _concat_column(received, "player_id")
    anchors = _concat_column(received, "anchor")
    highest_first = np.argsort(-anchors)
    ids, first = np.unique(listed[highest_first], return_index=True)
    anchor, routes = anchors[highest_first][first], {}
    for block, wanted in asked:
        left, right = (np.searchsorted(ids, wanted, side) for side in ("left", "right"))
        routes[block] = np.where(left < right, left, len(ids)).astype(np.int32)
    memory = {name: np.zeros((HISTORY_SIZE, len(ids))) for name in ("steps", "falls")}
    return {
        "player_id": ids,
        "routes": routes,
        "anchor": anchor,
        "rating": anchor,
        **memory,
    }


def ratings(keyed: tuple[int, dict]) -> Iterator[tuple]:
    """Send each block of pairings the ratings that it asked for; NaN for an unknown player."""
    home, players = keyed
    rating = np.append(players["rating"], np.nan)
    for block, positions in players["routes"].items():
        yield block, (home, rating[positions])


def sums(keyed: tuple[int, tuple], names: tuple[str, ...]) -> Iterator[tuple]:
    """Send home each player's named sums over the block's pairings between known players."""
    block, ((pairs,), received) = keyed
    rating = np.empty(len(pairs["ids"]))
    for home, values in received:
        rating[pairs["homes"][home]] = values
    p = _expected_score(*rating[pairs["sides"]])
    nb, score, p = (
        np.where(np.isnan(p), 0, x) for x in (pairs["nb"], pairs["score"], p)
    )
    surplus = score - nb * p
    variance = nb * p * (1 - p)
    by_colour = {
        "surplus": (surplus, -surplus),
        "variance": (variance, variance),
        "nb": (nb, nb),
        "score": (score, nb - score),
    }
    totals = np.array(
        [np.bincount(pairs["sides"].ravel(), np.r_[by_colour[x]]) for x in names]
    )
    for home, positions in pairs["homes"].items():
        yield home, (block, totals[:, positions])


def evaluate(grouped: tuple, names: tuple[str, ...]) -> dict:
    """Add each player's surplus and curvature at the new ratings, and complete the last fall."""
    (players,), received = grouped
    totals = np.zeros((len(names), len(players["rating"]) + 1))
    for block, values in sorted(received, key=lambda message: message[0]):
        totals[:, players["routes"][block]] += values
    real = dict(zip(names, totals[:, :-1]))
    p = _expected_score(players["rating"], players["anchor"])
    surplus = real.pop("surplus") + PRIOR_DRAWS * (0.5 - p)
    anchoring = LOG_ODDS_PER_POINT * PRIOR_DRAWS * p * (1 - p)
    curvature = LOG_ODDS_PER_POINT * real.pop("variance") + anchoring
    return (
        players
        | real
        | {
            "falls": np.vstack([players["falls"][:-1], players["falls"][-1] - surplus]),
            "surplus": surplus,
            "anchoring": anchoring,
            # Far from all opponents the curvature vanishes, and a step must not grow without bound.
            "curvature": np.maximum(curvature, np.abs(surplus) / SCALE).clip(1e-12),
        }
    )


def products(players: dict, tolerance: float) -> np.ndarray:
    """The block's share of the dot products, then its number of unsettled players."""
    surplus = players["surplus"]
    curvature = players["curvature"]
    left = np.vstack([players["steps"], players["falls"] / curvature])
    right = np.vstack([players["falls"], surplus])
    # Raising everybody alike changes only the imaginary games. If those can absorb every surplus
    # within the tolerance, the solution is no further away. The second bound is what floating
    # point can resolve.
    absorbed = tolerance * np.abs(players["rating"]) * players["anchoring"]
    settled = np.abs(surplus) <= np.maximum(absorbed, 1e-8 * curvature)
    return np.append(left @ right.T, np.count_nonzero(~settled))


def advance(players: dict, of_falls: np.ndarray, of_steps: np.ndarray) -> dict:
    """Take a new step with these weights and forget the oldest."""
    steps = players["steps"]
    falls = players["falls"]
    surplus = players["surplus"]
    step = (surplus - of_falls @ falls) / players["curvature"] + of_steps @ steps
    return _apply_step(players, step, [steps[1:], step], [falls[1:], surplus])


def retreat(players: dict, share: float) -> dict:
    """Take back a share of the last step."""
    steps = players["steps"]
    falls = players["falls"]
    surplus = players["surplus"]
    step = -share * steps[-1]
    return _apply_step(
        players, step, [steps[:-1], steps[-1] + step], [falls[:-1], falls[-1] + surplus]
    )


def strengths(players: dict) -> Iterator[tuple]:
    """The id, games, score and strength of each player with games that count."""
    played = players["nb"] > 0
    columns = (
        players["player_id"],
        players["nb"].astype(int),
        players["score"],
        players["rating"],
    )
    return zip(*(column[played].tolist() for column in columns))


def _apply_step(players: dict, step: np.ndarray, steps: list, falls: list) -> dict:
    memory = {"steps": np.vstack(steps), "falls": np.vstack(falls)}
    return players | memory | {"rating": players["rating"] + step}


def _expected_score(own: np.ndarray, opponent: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + 10.0 ** ((opponent - own) / SCALE))


def _concat_column(received: Iterable[dict], name: str) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int64), *(parcel[name] for parcel in received)]
    )


def _group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable").astype(np.int32)
    values, starts = np.unique(keys[order], return_index=True)
    return dict(zip(values.tolist(), np.split(order, starts[1:])))
