"""Suffix order of a byte string by the difference-cover method (modulus 3)."""

from __future__ import annotations

import numpy as np

_U = np.uint64


def packed_order(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stable order of keys below ``2 ** bits``, and the keys in that order."""
    room = max(1, (len(keys) - 1).bit_length())
    if bits + room > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Sorting key and position as one number is several times faster than argsort.
    packed = np.sort(keys.astype(_U) << _U(room) | np.arange(len(keys), dtype=_U))
    return (packed & _U((1 << room) - 1)).astype(np.int64), packed >> _U(room)


def _names(columns: list[np.ndarray], bits: int) -> tuple[np.ndarray, int]:
    """Number equal rows of ``columns`` alike, from 0 in sorted order, and count them."""
    keys, width, count = columns[0].astype(_U), bits, 1 << bits
    room = max(1, (len(keys) - 1).bit_length())
    for column in columns[1:]:
        if width + bits + room > 64:
            keys, count = _names([keys], width)
            keys, width = keys.astype(_U), max(1, (count - 1).bit_length())
        keys, width = keys << _U(bits) | column.astype(_U), width + bits
    order, keys = packed_order(keys, width)
    steps = np.zeros(len(keys), np.int64)
    np.cumsum(keys[1:] != keys[:-1], out=steps[1:])
    names = np.empty(len(keys), np.int64)
    names[order] = steps
    return names, int(steps[-1]) + 1


def suffix_ranks(letters: np.ndarray, bits: int) -> np.ndarray:
    """Rank of each suffix of ``letters`` (1 to ``2 ** bits - 1``).

    Triples at positions not divisible by three are sorted and named; if names
    repeat, the string of names is ranked in turn. The other suffixes follow from
    their first letter and the rank behind it, and are merged in.
    """
    n = len(letters)
    if n < 4:
        order = sorted(range(n), key=lambda i: letters[i:].tolist())
        return np.argsort(np.array(order, np.int64))
    text = np.concatenate([letters.astype(np.int64), np.zeros(4, np.int64)])
    # With n = 1 (mod 3), an empty suffix keeps the two halves of the names apart.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names, count = _names([text[sample], text[sample + 1], text[sample + 2]], bits)
    if count < len(names):
        names = suffix_ranks(names + 1, (count + 1).bit_length())
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names + 1
    room = int(len(sample) + 1).bit_length()

    rest = np.arange(0, n, 3)
    rest = rest[packed_order(text[rest].astype(_U) << _U(room) | rank[rest + 1].astype(_U), bits + room)[0]]
    ordered = np.empty(len(sample), np.int64)
    ordered[names] = sample
    ordered = ordered[ordered < n]
    ones, twos = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]

    def pair(at: np.ndarray) -> np.ndarray:
        return text[at] << room | rank[at + 1]

    before = np.searchsorted(pair(ones), pair(rest))
    heads = np.concatenate([twos, rest])
    first, count = _names([text[heads], text[heads + 1]], bits)
    triple = first << room | rank[heads + 2]
    before += np.searchsorted(triple[: len(twos)], triple[len(twos) :])
    place = before + np.arange(len(rest))
    merged = np.full(n, -1, np.int64)
    merged[place] = rest
    merged[merged < 0] = ordered
    ranks = np.empty(n, np.int64)
    ranks[merged] = np.arange(n)
    return ranks


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``data`` (bytes) in sorted order."""
    order = np.empty(len(data), np.int64)
    order[suffix_ranks(data.astype(np.int64) + 1, 9)] = np.arange(len(data))
    return order
