"""Vectorised 64-bit hashes of bytes, words and runs of them.

A run's hash is a polynomial over its codes modulo 2**64. Runs are joined from runs
of half their length, so all runs of length L cost about log2(L) passes over an array.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
# One random odd code per byte value.
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOW_32 = np.uint64(0xFFFFFFFF)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _joined(left: np.ndarray, n_left: int, right: np.ndarray, n_right: int) -> np.ndarray:
    """Hashes of runs of ``n_left + n_right`` codes from the hashes of their two parts."""
    rows = max(0, len(right) - n_left)
    power = np.uint64(pow(BASE, n_right, 1 << 64))
    return left[:rows] * power + right[n_left : n_left + rows]


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` codes from each position on; shorter rests have none."""
    whole, n_whole = None, 0
    part, n_part = codes, 1
    while True:
        if length & n_part:
            whole = part if whole is None else _joined(whole, n_whole, part, n_part)
            n_whole += n_part
        if n_part * 2 > length:
            return whole
        part = _joined(part, n_part, part, n_part)
        n_part *= 2


def leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the position of its smallest one.

    The upper 32 bits are compared and ties go to the leftmost position, so equal
    windows choose the same place wherever they stand.
    """
    low = (hashes & ~LOW_32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:]) if len(low) > span else low[:0]
        span *= 2
    rest = width - span
    if rest:
        low = np.minimum(low[:-rest], low[rest:]) if len(low) > rest else low[:0]
    return (low & LOW_32).astype(np.int64)
