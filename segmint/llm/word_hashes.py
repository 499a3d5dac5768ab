"""Hashes of the words of many texts at once.

A word is a run of bytes other than the ASCII white space (space, 0x09 to 0x0D).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from segmint.llm.batches import raw_bytes

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.random.default_rng(20240229).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for n, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size + size // 4, base, np.uint64)
            steps[0] = 1
            _powers[n] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``."""
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_ODD[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def find_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The column's bytes; start and end of each word in them; words per value."""
    data, lengths = raw_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACES[data], out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    bounds = np.cumsum(lengths)
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens[inner] |= inside[inner]
    closes[inner - 1] |= inside[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    counts = np.diff(np.searchsorted(starts, np.append(0, bounds)))
    return data, starts, ends, counts


def word_hashes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each value.
    ``lower`` folds A-Z (and no other letters) to lower case."""
    data, starts, ends, counts = find_words(column)
    return span_hashes(_LOWER[data] if lower else data, starts, ends), counts
