"""Vectorized XXH64 over many slices of one buffer, following the published specification."""

import numpy as np
import xxhash

# The five primes of XXH64.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32

# Slices are hashed in lockstep, stripe by stripe. Above this size, a direct xxhash call is faster.
_MAX_VECTORIZED_BYTES = 256


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of ``data[start:end]`` for each pair of offsets."""
    uint64_at = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1).copy()
    sizes = np.where(ends - starts > _MAX_VECTORIZED_BYTES, 0, ends - starts)
    hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    active = np.flatnonzero(sizes >= _STRIPE_BYTES)
    hashes[active] = _hash_stripes(
        uint64_at, starts[active], sizes[active] // _STRIPE_BYTES, seed
    )
    hashes += sizes.astype(np.uint64)

    tail_sizes = sizes & _STRIPE_BYTES - 1
    for offset in (0, 8, 16):
        active = np.flatnonzero(tail_sizes >= offset + 8)
        lane = _round(0, uint64_at[ends[active] - tail_sizes[active] + offset])
        hashes[active] = _rotate_left(hashes[active] ^ lane, 27) * _P1 + _P4
    active = np.flatnonzero(tail_sizes & 4 > 0)
    lane = uint64_at[ends[active] - (tail_sizes[active] & 7)] & 0xFFFFFFFF
    hashes[active] = _rotate_left(hashes[active] ^ lane * _P1, 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        active = np.flatnonzero(tail_sizes & 3 >= remaining)
        lane = data[ends[active] - remaining].astype(np.uint64)
        hashes[active] = _rotate_left(hashes[active] ^ lane * _P5, 11) * _P1

    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    hashes ^= hashes >> 32
    for i in np.flatnonzero(ends - starts > _MAX_VECTORIZED_BYTES):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], seed)
    return hashes


def _hash_stripes(
    uint64_at: np.ndarray, starts: np.ndarray, n_stripes: np.ndarray, seed: int
) -> np.ndarray:
    initial_state = np.array(
        [(seed + x) % 2**64 for x in (_P1 + _P2, _P2, 0, -_P1)], np.uint64
    )
    offsets = starts + np.arange(0, _STRIPE_BYTES, 8)[:, None]
    state = _round(initial_state[:, None], uint64_at[offsets])
    for stripe in range(1, n_stripes.max(initial=0)):
        active = np.flatnonzero(n_stripes > stripe)
        state[:, active] = _round(
            state[:, active], uint64_at[offsets[:, active] + stripe * _STRIPE_BYTES]
        )
    hashes = sum(map(_rotate_left, state, (1, 7, 12, 18)))
    for acc in state:
        hashes = (hashes ^ _round(0, acc)) * _P1 + _P4
    return hashes


def _round(state: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lane * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
