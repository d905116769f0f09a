"""Winnowed fingerprints of documents, and how alike neighbouring documents are.

Every run of ``GRAM`` bytes is hashed; each window of ``WINDOW`` neighbouring hashes
keeps its smallest, the rightmost of equals. Two texts that share a passage of at
least ``GRAM + WINDOW - 1`` bytes therefore keep a common hash inside it. A text with
fewer hashes than a window keeps one; a text shorter than ``GRAM`` is one hash.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegate.llm.arrays import gram_hashes, slices, sliding_min
from tidegate.llm.tables import documents

GRAM = 12
WINDOW = 32
#: Bits of a hash beside its position while a window's smallest is sought.
POSITION_BITS = 30


def fingerprint(text: bytes) -> np.ndarray:
    """Kept hashes (upper 34 bits) and positions (lower 30), in order of position."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    if len(data) < GRAM:
        data = np.concatenate([data, np.zeros(GRAM - len(data), np.uint8)])
    grams = gram_hashes(data, GRAM)
    back = np.uint64((1 << POSITION_BITS) - 1)
    # Counting positions from the end makes the rightmost of equal hashes smallest.
    marked = (grams & ~back) | (back - np.arange(len(grams), dtype=np.uint64))
    kept = sliding_min(marked, min(WINDOW, len(marked)))
    kept = kept[np.r_[True, kept[1:] != kept[:-1]]]
    return (kept & ~back) | (back - (kept & back))


def as_text(marks: np.ndarray) -> str:
    """Kept hashes (32 bits) and positions (32 bits) in base 64."""
    pairs = np.empty((len(marks), 2), "<u4")
    pairs[:, 0] = marks >> np.uint64(32)
    pairs[:, 1] = marks & np.uint64((1 << POSITION_BITS) - 1)
    return base64.b64encode(pairs.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the common hashes over the hashes of both; 1 for two empty texts."""
    a, b = np.unique(a >> np.uint64(POSITION_BITS)), np.unique(b >> np.uint64(POSITION_BITS))
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    return 2.0 * int((both[1:] == both[:-1]).sum()) / len(both)


def with_successors(df: DataFrame, key: str, text: str, partitions: int) -> DataFrame:
    """Rows in descending ``key`` order, cut into ranges that overlap by one row.

    Returns ``range, key, text, own``. Within a range each row is followed by its
    successor; where the successor opens the next range, a copy of it with ``own``
    false closes this one. The row after the last is the first. Texts move once.
    """
    rows = df.select(df[key].alias("key"), F.coalesce(df[text], F.lit("")).alias("text"))
    edges = sorted(
        set(df.approxQuantile(key, [i / partitions for i in range(1, partitions)], 0.001))
    )
    bounds = F.array(*[F.lit(int(e)).cast("long") for e in edges])
    # Ranges count from the largest keys; null keys come last.
    place = F.size(F.filter(bounds, lambda e: e >= F.coalesce("key", F.lit(-(1 << 63)))))
    ranged = rows.withColumn("range", place if edges else F.lit(0))
    ids = ranged.select("range", "key")
    firsts = ids.groupBy("range").agg(F.max("key").alias("key"))
    order = Window.orderBy("range")
    heads = firsts.select("key", F.lag("range").over(order).alias("before"), "range")
    last = heads.agg(F.max("range")).first()[0]
    tails = heads.select(
        F.col("range").alias("head_range"),
        F.col("key").alias("head_key"),
        F.coalesce("before", F.lit(last)).alias("before"),
    )
    # One row per range, as many as partitions.
    both = ranged.join(
        F.broadcast(tails),
        (F.col("range") == F.col("head_range")) & F.col("key").eqNullSafe(F.col("head_key")),
        "left",
    )
    own = F.struct(F.col("range"), F.lit(True).alias("own"))
    copy = F.struct(F.col("before").alias("range"), F.lit(False).alias("own"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return both.select("key", "text", F.inline(places))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and its edited text; a row is ready once its successor is read."""
    waiting, out = None, []
    for part in slices(batches, "text"):
        for place, own, key, text in zip(*(c.to_pylist() for c in part.columns)):
            marks = fingerprint(text.encode())
            if waiting and waiting[0] == place:
                _, before, was, before_marks = waiting
                tail = len(was) // 3
                edited = (was[: len(was) - tail] + text[:tail]).encode()
                changed = fingerprint(edited)
                out.append(
                    (
                        before,
                        len(was),
                        hashlib.sha256(edited).hexdigest(),
                        as_text(before_marks),
                        as_text(changed),
                        likeness(before_marks, changed),
                        likeness(before_marks, marks),
                    )
                )
            waiting = (place, key, text, marks) if own else None
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], names=COLUMNS)
            out = []


COLUMNS = [
    "key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
]


def edit_fingerprints(df: DataFrame, key: str, text: str, partitions: int) -> DataFrame:
    """Fingerprint each text, the text with its last third overwritten, and the successor.

    The successor is the next row by descending ``key`` (after the last, the first);
    its opening replaces the last third of the text. ``near_edited`` and ``near_next``
    are the likeness of the text's fingerprint to that of its edited text and of its
    successor. Null texts count as empty and null keys come last; rows with equal keys
    follow one another in the order of their texts; other columns are ignored.
    """
    ranged = with_successors(df, key, text, partitions)
    placed = ranged.select("range", "own", "key", "text").repartitionById(partitions, "range")
    rows = placed.sortWithinPartitions("range", F.desc("own"), F.desc_nulls_last("key"), "text")
    kind = df.schema[key].dataType.simpleString()
    out = rows.mapInArrow(
        _compare,
        f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )
    return out.withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, its edited text and its successor."""
    docs = documents(spark, data_dir)
    partitions = max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return edit_fingerprints(docs, "doc_id", "text", partitions)
