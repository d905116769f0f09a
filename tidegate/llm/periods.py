"""Stretches of a text that repeat themselves: all maximal runs of its words.

A run is a stretch of words with a smallest period q, at least twice as long as q, that
no neighbouring word extends. They are found with a dictionary of basic factors: for each
power of two L, equal stretches of L words get equal names. For each stretch, its next
equals within 2 L words form arithmetic progressions, and the distance to the first
element of each progression is proposed as a period. Comparing names then extends a
proposal as far as the period holds, in logarithmically many steps, and stretches proposed
more than once are kept once, with their smallest period.

Texts are worked on whole, many short ones together in one array; a mark that equals
nothing stands between them, so no stretch crosses a text's end. Names are kept only for
stretches that occur again in their array, so most of the work ends after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.arrays import slices

LEAST = 12


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys (equal ones by position), and a new name for each, from 0."""
    order = np.argsort(keys, kind="stable")
    new = np.r_[False, keys[order][1:] != keys[order][:-1]]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(new)
    return order, names


class Factors:
    """Names of all stretches of 1, 2, 4, ... words that occur more than once.

    ``levels[k]`` holds the sorted starts of repeated stretches of ``2 ** k`` words and
    their names. A start that is absent has a stretch that equals no other.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        at, names = np.arange(self.size), words.astype(np.int64)
        while len(at):
            order, names = _ranks(names)
            again = np.bincount(names)[names] > 1
            at, names = at[again], names[again]
            if not len(at):
                break
            self.levels.append((at, names))
            # Twice the length: both halves must occur again.
            length = 1 << (len(self.levels) - 1)
            second, found = self._find(len(self.levels) - 1, at + length)
            at, names = at[found], names[found] * self.size + second[found]

    def _find(self, k: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Names of the stretches of ``2 ** k`` words from ``starts``, and which have one."""
        at, names = self.levels[k]
        place = np.minimum(np.searchsorted(at, starts), len(at) - 1)
        return names[place], at[place] == starts

    def _equal(self, k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first, has_first = self._find(k, a)
        second, has_second = self._find(k, b)
        return has_first & has_second & (first == second)

    def proposals(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and distances of equal stretches that may show a period."""
        starts, periods = [], []
        for k, (at, names) in enumerate(self.levels):
            order = np.argsort(names, kind="stable")
            place, name = at[order], names[order]
            count = len(place)
            gap = np.full(count, -1)
            gap[:-1] = np.where(name[1:] == name[:-1], place[1:] - place[:-1], -1)
            # Last element of the progression that an element and its successor begin.
            turns = np.flatnonzero(np.r_[gap[1:] != gap[:-1], True])
            last = turns[np.searchsorted(turns, np.arange(count))] + 1
            here = np.flatnonzero((gap > 0) & (gap < 2 << k))
            then = here.copy()
            while len(here):
                distance = place[then + 1] - place[here]
                starts.append(place[here])
                periods.append(distance)
                then = last[then]
                go = then < count
                go[go] = gap[then[go]] > 0
                here, then = here[go], then[go]
                near = place[then + 1] - place[here] < 2 << k
                here, then = here[near], then[near]
        if not starts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        start, period = np.concatenate(starts), np.concatenate(periods)
        # Neighbours at one distance lie in one run: the first of them is enough.
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        fresh = np.r_[True, (np.diff(period) != 0) | (np.diff(start) > 1)]
        return start[fresh], period[fresh]

    def extend(self, start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one word positions between which each period holds."""
        low, high = start.copy(), start.copy()
        # Stretches of one length may match many times in a row only at the longest length.
        for k in reversed(range(len(self.levels))):
            length, open_ = 1 << k, np.arange(len(start))
            while len(open_):
                open_ = open_[self._equal(k, high[open_], high[open_] + period[open_])]
                high[open_] += length
            open_ = np.arange(len(start))
            while len(open_):
                open_ = open_[self._equal(k, low[open_] - length, low[open_] - length + period[open_])]
                low[open_] -= length
        return low, high + period


def find_runs(words: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``least`` words, by start and period.

    ``words`` are numbers; one that occurs once ends every run.
    """
    factors = Factors(words)
    start, period = factors.proposals()
    low, high = factors.extend(start, period)
    found = high - low >= np.maximum(least, 2 * period)
    low, high, period = low[found], high[found], period[found]
    # One stretch proposed with several periods keeps the smallest.
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    first = np.ones(len(low), bool)
    first[1:] = (np.diff(low) != 0) | (np.diff(high) != 0)
    low, high, period = low[first], high[first], period[first]
    order = np.lexsort((period, low))
    return low[order], (high - low)[order], period[order]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, list[int]]:
    """Words as numbers, equal within a text and never across texts, with a mark after each text."""
    flat: list[int] = []
    bounds = [0]
    for words in texts:
        known: dict[bytes, int] = {}
        base = len(flat)
        flat.extend([known.setdefault(w, base + len(known)) for w in words])
        flat.append(len(flat))
        bounds.append(len(flat))
    return np.array(flat, np.int64), bounds


def _collapse(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """The words that no run covers after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()])


RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(df: DataFrame, key: str, text: str, least: int = LEAST) -> DataFrame:
    """Runs of repeated words per text, and the text with each run cut to its first period.

    Returns ``key, runs, collapsed``: ``runs`` by start and period, in numbers of words from
    0, and the words that are left, joined by single blanks. Words are stretches without
    ASCII white space. Null and empty texts have no runs; repeated rows are judged each;
    other columns are ignored.
    """
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = [(t or "").encode().split() for t in part.column(1).to_pylist()]
            numbers, bounds = _numbered(texts)
            start, length, period = find_runs(numbers, least)
            ends = np.searchsorted(start, bounds)
            start -= np.repeat(bounds[:-1], np.diff(ends))
            left = [
                _collapse(words, start[a:b], length[a:b], period[a:b]) if b > a else b" ".join(words)
                for words, a, b in zip(texts, ends[:-1].tolist(), ends[1:].tolist())
            ]
            runs = pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)
            collapsed = pa.array(left, pa.binary()).cast(pa.string())
            yield pa.record_batch([part.column(0), listed, collapsed], names=["key", "runs", "collapsed"])

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    return rows.mapInArrow(run, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def run_digests(df: DataFrame, key: str, text: str) -> DataFrame:
    """``collapse_runs`` in a few numbers: the longest run, and digests of all runs and of what is left.

    Returns ``key, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``. Of equally long runs the first counts, then the one of smallest
    period; texts without runs have nulls there. The list of runs is digested as lines
    ``start,length,period``.
    """
    found = collapse_runs(df, key, text)
    top = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        F.col("top.n").alias("length"),
        (-F.col("top.col3")).alias("period"),
        F.floor(1000 * F.col("top.n") / -F.col("top.col3")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
