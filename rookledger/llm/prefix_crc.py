"""Compute the CRC-32 of any byte range from the prefix CRCs at its endpoints.

A CRC is linear over GF(2): ``crc(ab) = shift(crc(a), len(b)) xor crc(b)``, where the shift is
multiplication by a power of x modulo the polynomial. The shifted CRC of the shorter prefix thus
cancels out of the longer one, so a range costs a few table lookups regardless of its length.
"""

import zlib
from itertools import accumulate

import numpy as np

_CRC_MASK = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [zlib.crc32(bytes([x]), _CRC_MASK) ^ _CRC_MASK for x in range(256)], np.uint32
)

# A 32-bit linear map is stored as four lookup tables, one per input byte.
_IDENTITY = (np.arange(256) << np.arange(0, 32, 8)[:, None]).ravel().astype(np.uint32)
_SHIFT_BY_A_BYTE = _CRC_TABLE[_IDENTITY & 255] ^ _IDENTITY >> 8

_LANE_BYTES = 128
_RADIX = 32


def compute_prefix_crcs(data: np.ndarray) -> np.ndarray:
    """Return the CRC of every prefix, from the empty prefix to the full input.

    The input is split into lanes, and each vectorized step advances all lanes by one byte.
    """
    lanes = np.pad(data, (0, _LANE_BYTES - len(data) % _LANE_BYTES)).reshape(
        -1, _LANE_BYTES
    )
    initial_crcs = accumulate(
        lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0
    )
    crcs = np.empty(lanes.shape[::-1], np.uint32)
    register = ~np.fromiter(initial_crcs, np.uint32, len(lanes))
    for step, byte in enumerate(lanes.T.copy()):
        crcs[step] = ~register
        register = _CRC_TABLE.take(register.astype(np.uint8) ^ byte) ^ register >> 8
    return crcs.T.ravel()[: len(data) + 1]


def compute_range_crcs(
    prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC of each byte range ``[start, end)``."""
    return prefix_crcs[ends] ^ _shift_crcs(
        prefix_crcs[starts], ends - starts, _SHIFT_BY_A_BYTE
    )


def _shift_crcs(
    crcs: np.ndarray, shift_counts: np.ndarray, shift_table: np.ndarray
) -> np.ndarray:
    """Shift each CRC by its shift count, processing one base-``_RADIX`` digit at a time."""
    powers = [_IDENTITY]
    for _ in range(_RADIX):
        powers.append(_apply_lookup_tables(powers[-1], shift_table))
    crcs = _apply_lookup_tables(
        crcs, np.concatenate(powers), (shift_counts & _RADIX - 1) * len(_IDENTITY)
    )
    pending = np.flatnonzero(shift_counts >= _RADIX)
    if len(pending):
        crcs[pending] = _shift_crcs(
            crcs[pending], shift_counts[pending] // _RADIX, powers[-1]
        )
    return crcs


def _apply_lookup_tables(
    values: np.ndarray, tables: np.ndarray, offset: np.ndarray | int = 0
) -> np.ndarray:
    result = np.zeros_like(values)
    for byte_index in range(4):
        result ^= tables[256 * byte_index :].take(
            offset + (values >> 8 * byte_index & 255)
        )
    return result
