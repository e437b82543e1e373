"""Hashes of all stretches of a byte array, from running sums of bytes times powers."""

from __future__ import annotations

import numpy as np

BASE, INVERSE = np.uint64(0x100000001B3), np.uint64(pow(0x100000001B3, -1, 1 << 64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Element i is the sum over the first i bytes; stretches are differences, scaled back by ``INVERSE``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return sums
