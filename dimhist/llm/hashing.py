"""Vectorised XXH64 over many short spans of one buffer, avoiding a Python call per span."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

# Same seed as Spark's ``xxhash64``, so the hashes match.
SEED = 42

# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

# XXH64 switches to stripe processing at this length. Such spans are rare and hashed individually.
_STRIPE_BYTES = 32


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``data[start:stop]`` for each span."""
    lengths = stops - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64) + (_PRIME_5 + SEED)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = (
            _rotate_left(uint64_view[starts[rows] + offset] * _PRIME_2, 31) * _PRIME_1
        )
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _PRIME_1 + _PRIME_4

    tail = uint64_view[starts + (lengths & ~7)]
    rows = np.flatnonzero(lengths & 4 > 0)
    lane = (tail[rows] & 0xFFFFFFFF) * _PRIME_1
    hashes[rows] = _rotate_left(hashes[rows] ^ lane, 23) * _PRIME_2 + _PRIME_3
    tail[rows] >>= 32
    for offset in range(3):
        rows = np.flatnonzero(lengths & 3 > offset)
        lane = (tail[rows] >> 8 * offset & 0xFF) * _PRIME_5
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 11) * _PRIME_1

    hashes = avalanche(hashes)
    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    long_spans = map(slice, starts[rows].tolist(), stops[rows].tolist())
    hashes[rows] = np.fromiter(
        (xxh64_intdigest(data[span], SEED) for span in long_spans), "u8"
    )
    return hashes


def avalanche(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively so that each output bit depends on every input bit."""
    values = (values ^ values >> 33) * _PRIME_2
    values = (values ^ values >> 29) * _PRIME_3
    return values ^ values >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
