"""Minimal perfect hashing of sets of numbers.

``n`` keys get the numbers 0 to n - 1, each its own, with a few bits per key and without
the keys themselves. Keys are hashed into a row of cells; those alone in their cell are
done, the others go on to the next, shorter row. A key's number is the count of taken
cells before its own. A key from outside the set gets some number or none, so callers keep
the keys in order of their numbers and compare.
"""

from __future__ import annotations

import numpy as np

from tidegate.llm.arrays import ODD, mix

#: Cells per key of a row: more cells take more room and need fewer rows.
SPREAD = 2


def _cells(keys: np.ndarray, row: int, size: int) -> np.ndarray:
    return mix((keys.astype(np.uint64) + np.uint64(row + 1)) * ODD) % np.uint64(size)


class PerfectHash:
    """Numbers of the keys it was built from; ``rows`` are all it needs."""

    def __init__(self, rows: list[np.ndarray]):
        self.rows = rows
        counts = np.cumsum([0, *[int(taken.sum()) for taken in rows]])
        self.size = int(counts[-1])
        self.before = [np.cumsum(taken, dtype=np.int64) - 1 + start for taken, start in zip(rows, counts)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct non-negative ``keys``."""
        rows: list[np.ndarray] = []
        while len(keys):
            size = SPREAD * len(keys) + 1
            cells = _cells(keys, len(rows), size)
            alone = np.bincount(cells.astype(np.int64), minlength=size) == 1
            rows.append(alone)
            keys = keys[~alone[cells]]
        return cls(rows)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys from outside the set."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for row, (taken, before) in enumerate(zip(self.rows, self.before)):
            cells = _cells(keys[left], row, len(taken))
            hit = taken[cells]
            out[left[hit]] = before[cells[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.rows), *map(len, self.rows)], np.int64).tobytes()
        return sizes + b"".join(np.packbits(taken).tobytes() for taken in self.rows)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, np.int64, 1)[0])
        at, rows = 8 * (count + 1), []
        for size in np.frombuffer(data, np.int64, count, 8).tolist():
            end = at + (size + 7) // 8
            rows.append(np.unpackbits(np.frombuffer(data[at:end], np.uint8), count=size).astype(bool))
            at = end
        return cls(rows)
