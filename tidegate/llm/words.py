"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

from tidegate.llm.arrays import mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the number of words before each text.

    Words end at ASCII white space and at the ends of texts; A-Z count as a-z.
    """
    data = _LOWER[data]
    gap = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = gap[1:] != gap[:-1]
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    words = ~gap[starts] if len(starts) else np.empty(0, bool)
    starts, ends = starts[words], ends[words]
    # Hash of a word: the polynomial of its letters, from running sums over the text.
    letters = mix(data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))
    sums = np.r_[np.uint64(0), np.cumsum(letters, dtype=np.uint64)]
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    first = np.searchsorted(starts, bounds)
    return hashes, first
