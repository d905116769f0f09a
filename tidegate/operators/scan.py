"""Running aggregates that stay parallel under skewed keys.

A running total per key is a window over the key's rows in order. Written as a
plain ``Window.partitionBy(key)``, one task would hold a whole key, and a key may
carry a third of all rows. Here rows are cut into ordered buckets as well:

1. every row gets a bucket that never decreases along the order;
2. a small aggregate gives each (key, bucket) its partial value, and a window over
   that small table gives each bucket the value carried in from earlier buckets;
3. the carried value enters each (key, bucket) partition as a leading row, and one
   window pass over (key, bucket) yields the exact running value for every row.

Rows are shuffled once, on (key, bucket); the carry path only moves one row per
(key, bucket). With no key, the same steps give global running values such as
ranks or a watermark over all rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TAG = "_scan_tag"
BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running value: ``name`` receives ``kind`` of ``value`` over the frame.

    kind is ``sum``, ``max`` or ``last`` (the latest non-null value in order).
    """

    name: str
    kind: str
    value: Column


#: Parts of equal row counts that an order column is cut into, each then by equal widths.
SEGMENTS = 32


def order_bucket(df: DataFrame, column: str, target_rows: int = 2_000_000, on: str | None = None) -> Column:
    """Bucket numbers that rise with an integer column and hold about ``target_rows`` rows each.

    The edges follow the column's quantiles in ``df``, so far-off values do not crowd the others
    into one bucket. Counts and quantiles are planning figures only: any values give correct
    results. ``on`` names the column to look at where the buckets are used.
    """
    value = F.col(on or column)
    buckets = math.ceil(df.agg(F.count(column)).first()[0] / target_rows)
    if buckets <= 1:
        return F.lit(0).cast("long")
    segments = min(SEGMENTS, buckets)
    # The outermost bucket on either side is a segment of its own: what lies far off is there.
    shares = sorted({0.0, 1 / buckets, *(i / segments for i in range(1, segments)), 1 - 1 / buckets, 1.0})
    found = df.agg(F.percentile_approx(column, shares, min(200_000, max(10_000, 10 * buckets)))).first()[0]
    parts, number = [], 0
    for low, high, rows in zip(found, found[1:], (b - a for a, b in zip(shares, shares[1:]))):
        if high > low:
            count = min(max(1, round(rows * buckets)), high - low)
            parts.append((low, math.ceil((high - low) / count), number, count))
            number += count

    def pick(some: list[tuple[int, int, int, int]]) -> Column:
        if len(some) == 1:
            low, width, first, count = some[0]
            step = F.floor((value - F.lit(low)) / F.lit(width)).cast("long")
            return F.lit(first) + F.greatest(F.lit(0), F.least(step, F.lit(count - 1)))
        middle = len(some) // 2
        return F.when(value < F.lit(some[middle][0]), pick(some[:middle])).otherwise(pick(some[middle:]))

    return F.when(value.isNotNull(), pick(parts)).cast("long") if parts else F.lit(0).cast("long")


def int_bucket(column: str | Column, width: int) -> Column:
    """Bucket number of an integer order column for buckets of ``width``."""
    col = F.col(column) if isinstance(column, str) else column
    return F.floor(col / F.lit(width)).cast("long")


def _partial(kind: str, value: str, order: list[str]) -> Column:
    if kind == "sum":
        return F.sum(value)
    if kind == "max":
        return F.max(value)
    if kind == "last":
        # The non-null value with the greatest order within the bucket.
        key = F.when(F.col(value).isNotNull(), F.struct(*order))
        return F.max_by(F.col(value), key)
    raise ValueError(f"unknown running kind {kind!r}")


def _over(kind: str, value: str, window) -> Column:
    if kind == "sum":
        return F.sum(value).over(window)
    if kind == "max":
        return F.max(value).over(window)
    if kind == "last":
        return F.last(value, ignorenulls=True).over(window)
    raise ValueError(f"unknown running kind {kind!r}")


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    values: list[Running],
    frame: str = "rows",
) -> DataFrame:
    """Add running values per key along ``order``, split by ``bucket``.

    frame:
      ``rows``       rows up to and including the current one (order must be total
                     for the result to be deterministic);
      ``rows_before`` rows strictly before the current one;
      ``range``      rows whose single order value is <= the current one (ties in);
      ``range_before`` rows whose single order value is < the current one
                     (integer order).

    ``bucket`` must not decrease along ``order`` within a key. Null keys form
    their own group, as in ``groupBy``.
    """
    if frame.startswith("range") and len(order) != 1:
        raise ValueError("range frames need exactly one order column")
    names = [f"_scan_v{i}" for i in range(len(values))]
    rows = df.withColumn(BUCKET, bucket).withColumn(TAG, F.lit(1))
    for name, spec in zip(names, values):
        rows = rows.withColumn(name, spec.value)

    # Per (key, bucket) partial values, then what earlier buckets carry in.
    partial = rows.groupBy(*keys, BUCKET).agg(
        *[_partial(spec.kind, name, order).alias(name) for name, spec in zip(names, values)]
    )
    earlier = (
        Window.partitionBy(*keys) if keys else Window.partitionBy()
    ).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = partial.select(
        *keys,
        BUCKET,
        *[_over(spec.kind, name, earlier).alias(name) for name, spec in zip(names, values)],
    ).withColumn(TAG, F.lit(0))

    # The carry row leads its (key, bucket) partition: tag 0 sorts before data
    # rows, and its order columns are null, which sorts first in range frames.
    both = rows.unionByName(carry, allowMissingColumns=True)
    part = Window.partitionBy(*keys, BUCKET)
    if frame == "rows":
        w = part.orderBy(TAG, *order).rowsBetween(Window.unboundedPreceding, 0)
    elif frame == "rows_before":
        w = part.orderBy(TAG, *order).rowsBetween(Window.unboundedPreceding, -1)
    elif frame == "range":
        w = part.orderBy(F.col(order[0]).asc_nulls_first()).rangeBetween(
            Window.unboundedPreceding, 0
        )
    elif frame == "range_before":
        w = part.orderBy(F.col(order[0]).asc_nulls_first()).rangeBetween(
            Window.unboundedPreceding, -1
        )
    else:
        raise ValueError(f"unknown frame {frame!r}")
    out = both.select(
        "*",
        *[_over(spec.kind, name, w).alias(spec.name) for name, spec in zip(names, values)],
    )
    return out.where(F.col(TAG) == 1).drop(TAG, BUCKET, *names)


def row_numbers(
    df: DataFrame, order: list[str], bucket: Column, name: str = "row_no"
) -> DataFrame:
    """Number all rows from 1 along ``order`` without a single-task window.

    ``bucket`` must not decrease along ``order``; a bucket's rows share a task, so
    it should bound the rows per bucket (an integer key range does).
    """
    return running(df, [], order, bucket, [Running(name, "sum", F.lit(1).cast("long"))])
