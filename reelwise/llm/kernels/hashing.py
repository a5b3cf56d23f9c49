"""Vectorised hashing of short slices of a byte array."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

# XXH64 processes inputs of at least this length in stripes; these are delegated to `xxhash`.
_STRIPE_BYTES = 32


def read_lanes(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijective mix of 64-bit integers."""
    values = (values ^ values >> 33) * _P2
    values = (values ^ values >> 29) * _P3
    return values ^ values >> 32


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each `data[start:end]` slice."""
    sizes, lanes = ends - starts, read_lanes(data)
    state = sizes.astype(np.uint64) + _P5 + np.uint64(seed)

    rows = np.flatnonzero(sizes >= 8)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        lane = _rotate_left(lanes[starts[rows] + offset] * _P2, 31) * _P1
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _P1 + _P4
        rows = rows[sizes[rows] >= offset + 16]

    tail = lanes[starts + (sizes & ~7)]
    rows = np.flatnonzero(sizes & 4)
    state[rows] = (
        _rotate_left(state[rows] ^ (tail[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(sizes & 3 > offset)
        state[rows] = (
            _rotate_left(state[rows] ^ (tail[rows] >> 8 * offset & 0xFF) * _P5, 11)
            * _P1
        )

    hashes, view = mix64(state), memoryview(data)
    rows = np.flatnonzero(sizes >= _STRIPE_BYTES)
    bounds = zip(starts[rows].tolist(), ends[rows].tolist())
    digests = (xxhash.xxh64_intdigest(view[start:end], seed) for start, end in bounds)
    hashes[rows] = np.fromiter(digests, np.uint64, len(rows))
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
