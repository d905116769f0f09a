"""Abusive texts, known by word stems that labelled toxic texts use far more than others do.

A stem is the start of a word, so inflected forms count together. Its uses are taken as
Poisson counts: each use speaks for a toxic text by how much more frequent the stem is
there, and each word without one speaks slightly against it, so that a stem that occurs by
chance does not condemn a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.arrays import flat_text, slices
from tidegate.session import run_dir

#: Stems are learnt from at most so many labelled rows, drawn by a hash of their key.
LABELLED_ROWS = 20_000
#: A stem is the first bytes of a word of at least ``WORD_BYTES`` bytes.
STEM_BYTES, WORD_BYTES = 6, 4
#: A stem marks toxic texts if so many of them have it, it is so many times as frequent
#: there as elsewhere, and it makes up this share of their words, so there are at most
#: 100,000 such stems.
MARK_TEXTS, MARK_RATIO, MARK_SHARE = 10, 4.0, 1e-5
#: Uses of a stem that count per text while learning.
USES = 3

#: Letters in lower case, and 0 for every other byte; bytes of non-ASCII characters are letters.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[65:91] += 32
_LETTER[[*range(65), *range(91, 97), *range(123, 128)]] = 0


def word_stems(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stem of every word of the texts as a number, and which text it is in."""
    letters = np.r_[_LETTER[data], np.uint8(0)]
    inside = letters > 0
    cut = np.zeros(len(letters), bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (cut | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside[:-1] & (cut[1:] | ~inside[1:])) + 1
    long = ends - starts >= WORD_BYTES
    starts, ends = starts[long], ends[long]
    stems = np.zeros(len(starts), np.int64)
    for i in range(STEM_BYTES):
        at = np.minimum(starts + i, ends)
        stems |= np.where(at < ends, letters[at], 0).astype(np.int64) << (8 * i)
    return stems, np.searchsorted(bounds, starts, "right") - 1


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice, label and stem: uses and texts. Stem 0 stands for all words."""
    for part in slices(batches, "text"):
        toxic = part.column(0).to_numpy(zero_copy_only=False)
        stems, text = word_stems(*flat_text(part.column(1)))
        order = np.lexsort((stems, text))
        stems, text = stems[order], text[order]
        new = np.r_[True, (stems[1:] != stems[:-1]) | (text[1:] != text[:-1])][: len(stems)]
        first = np.flatnonzero(new)
        uses = np.minimum(np.diff(np.r_[first, len(stems)]), USES)
        for label in (0, 1):
            own = toxic[text[first]] == label
            found, where = np.unique(stems[first][own], return_inverse=True)
            yield pa.record_batch(
                [
                    pa.array(np.r_[0, found]),
                    pa.array(np.full(len(found) + 1, label)),
                    pa.array(np.r_[(toxic[text] == label).sum(), np.bincount(where, uses[own], len(found))].astype(np.int64)),
                    pa.array(np.r_[(toxic == label).sum(), np.bincount(where, minlength=len(found))]),
                ],
                names=["stem", "toxic", "uses", "texts"],
            )


@dataclass
class Marks:
    """Stems that mark toxic texts: log odds without any, per use, and per word of the text."""

    start: float
    stems: np.ndarray
    weights: np.ndarray
    per_word: float

    def odds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log odds of each text being toxic, with stem uses as Poisson counts."""
        stems, text = word_stems(data, bounds)
        at = np.minimum(np.searchsorted(self.stems, stems), max(len(self.stems) - 1, 0))
        weight = np.where(self.stems[at] == stems, self.weights[at], 0.0) if len(self.stems) else np.zeros(len(stems))
        return self.start + np.bincount(text, weight - self.per_word, len(bounds) - 1)


def learn_marks(rows: DataFrame, known: DataFrame) -> Marks:
    """Stems and their weights from the rows (``key``, ``text``) that ``known`` labels.

    ``known`` has ``key`` and ``toxic`` (0 or 1); null labels are ignored.
    """
    spark = rows.sparkSession
    labelled = known.where("toxic is not null").select("key", "toxic").distinct()
    labelled = labelled.orderBy(F.xxhash64("key"), "key", "toxic").limit(LABELLED_ROWS)
    texts = rows.join(F.broadcast(labelled), "key").select(F.col("toxic").cast("long"), "text")
    sums = [
        F.sum(F.when(F.col("toxic") == label, F.col(name)).otherwise(0)).alias(f"{name}_{kind}")
        for name in ("uses", "texts")
        for label, kind in enumerate(("other", "toxic"))
    ]
    folder = run_dir(spark, "abuse")
    counted = texts.mapInArrow(_count_stems, "stem long, toxic long, uses long, texts long")
    counted.groupBy("stem").agg(*sums).where(f"stem = 0 or texts_toxic >= {MARK_TEXTS}").write.parquet(f"{folder}/stems")
    stems = spark.read.parquet(f"{folder}/stems")
    total = stems.where("stem = 0").first()
    if total is None:
        return Marks(0.0, np.empty(0, np.int64), np.empty(0), 0.0)
    toxic = (F.col("uses_toxic") + 0.5) / F.lit(total["uses_toxic"] + 1.0)
    other = (F.col("uses_other") + 0.5) / F.lit(total["uses_other"] + 1.0)
    found = (
        stems.where("stem <> 0")
        .select("stem", toxic.alias("toxic"), other.alias("other"))
        .where((F.col("toxic") >= MARK_SHARE) & (F.col("toxic") > F.col("other") * MARK_RATIO))
        .orderBy("stem")
        .collect()  # at most 1 / MARK_SHARE rows
    )
    of_toxic, of_other = (np.array([r[name] for r in found], float) for name in ("toxic", "other"))
    start = float(np.log((total["texts_toxic"] + 0.5) / (total["texts_other"] + 0.5)))
    stems = np.array([r["stem"] for r in found], np.int64)
    return Marks(start, stems, np.log(of_toxic / of_other), float((of_toxic - of_other).sum()))
