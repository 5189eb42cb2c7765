"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20)
#: A random number for each byte; A-Z count as a-z.
_BYTES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_PLACES = _RANDOM.integers(0, 2**63, WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits look random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(size: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """(base**i, base**-i) modulo 2**64 for i up to ``size`` at least."""
    size = 1 << max(21, int(size).bit_length())
    return _powers(size, base), _powers(size, pow(base, -1, 2**64))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """h with (h[b] - h[a]) * base**-a the hash of values[a:b], whatever stands around it."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0][:len(values)], out=out[1:])
    return out


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text ``data[bounds[i]:bounds[i + 1]]``.

    A shingle is five words in a row, or all words of a text that has fewer; words are separated
    by ASCII white space, and A-Z equal a-z."""
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    space = _SPACE[data]
    before, after = np.r_[True, space[:-1]] if len(data) else space, np.r_[space[1:], True] if len(data) else space
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    ends = np.flatnonzero(~space & (after | edge[1:])) + 1
    sums = prefix_hashes(_BYTES[data])
    words = mix((sums[ends] - sums[starts]) * powers(len(data))[1][starts])
    first = np.searchsorted(starts, bounds)
    runs = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for i in range(WORDS):
        runs += words[i:len(runs) + i] * _PLACES[i]
    runs = mix(runs)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a:b - WORDS + 1]))
        else:
            few = words[a:b] * _PLACES[:b - a]
            sets.append(mix(few.sum(keepdims=True) + _PLACES[WORDS] * np.uint64(b - a)) if b > a else few)
    return sets
