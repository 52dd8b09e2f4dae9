"""Word boundaries and 64-bit word hashes of byte strings, computed on whole arrays."""

from __future__ import annotations

import numpy as np

BASE, STEP = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(STEP)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: bytes, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word in ``data``.

    ``word_bytes`` gives each byte's value inside words, and 0 for bytes between words.
    """
    values = word_bytes[np.frombuffer(data, np.uint8)]
    inside = np.concatenate([[False], values > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a polynomial of its bytes: a difference of prefix sums, moved to exponent 0.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(BASE, len(data)), dtype=np.uint64)])
    back = _powers(pow(BASE, -1, 1 << 64), len(data))
    return starts, ends, mixed((sums[ends] - sums[starts]) * back[starts])
