"""Hashes of all runs of a fixed length in a sequence, and what follows from them."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {b: np.ones(1, np.uint64) for b in (BASE, INVERSE)}


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < size:
        steps = np.full(1 << size.bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:size]


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` codes (random 64-bit numbers,
    one for each symbol); equal runs have equal hashes."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes)), out=sums[1:])
    found = (sums[length:] - sums[:count]) * powers(INVERSE, count)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def filled(flags: np.ndarray, width: int) -> np.ndarray:
    """Where ``width`` neighbouring flags are all set."""
    return lowest(flags, width)


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``width`` from a flagged start."""
    steps = np.zeros(size + 1, np.int64)
    places = np.flatnonzero(starts)
    np.add.at(steps, places, 1)
    np.subtract.at(steps, places + width, 1)
    return np.cumsum(steps[:size]) > 0
