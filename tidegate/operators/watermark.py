"""Event time with a bounded disorder allowance, over all sensors together.

Readings arrive in ``received_ms`` order; rows with equal arrival arrive
together. A reading's ``mark`` is the largest event timestamp among readings
that arrived strictly earlier, minus the allowance. A reading at or below its
mark is late: the watermark drops it, and the quarantine keeps exactly those.

The mark is a global running maximum along arrival. Through the bucketed scan
it is computed per arrival-time bucket with the maximum of earlier buckets
carried in, so no single task sees the whole stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.scan import Running, order_bucket, running

MARK = "_mark"


def with_mark(
    readings: DataFrame,
    allowance_ms: int = 5000,
    time: str = "timestamp",
    arrival: str = "received_ms",
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``_mark``: latest event time seen strictly before arrival, less the
    allowance (null for the first arrivals)."""
    if bucket is None:
        bucket = order_bucket(readings, arrival)
    out = running(
        readings, [], [arrival], bucket, [Running("_latest", "max", F.col(time))],
        frame="range_before",
    )
    return out.withColumn(MARK, F.col("_latest") - F.lit(allowance_ms)).drop("_latest")


def on_time(
    readings: DataFrame,
    allowance_ms: int = 5000,
    time: str = "timestamp",
    arrival: str = "received_ms",
    bucket: Column | None = None,
) -> DataFrame:
    """Readings the watermark keeps, with ``event_time`` as a UTC timestamp."""
    cols = readings.columns
    marked = with_mark(readings, allowance_ms, time, arrival, bucket)
    return marked.where(F.col(MARK).isNull() | (F.col(time) > F.col(MARK))).select(
        *cols, F.timestamp_millis(F.col(time)).alias("event_time")
    )


def late(
    readings: DataFrame,
    allowance_ms: int = 5000,
    time: str = "timestamp",
    arrival: str = "received_ms",
    bucket: Column | None = None,
) -> DataFrame:
    """Readings the watermark drops, with ``lateness_ms``: how far they fall
    behind the latest earlier event time."""
    cols = readings.columns
    marked = with_mark(readings, allowance_ms, time, arrival, bucket)
    return marked.where(F.col(time) <= F.col(MARK)).select(
        *cols, (F.col(MARK) + F.lit(allowance_ms) - F.col(time)).alias("lateness_ms")
    )


def split_late(
    readings: DataFrame,
    path: str,
    allowance_ms: int = 5000,
    time: str = "timestamp",
    arrival: str = "received_ms",
    bucket: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write on-time and late readings to their own tables in one pass.

    Rows go under ``path`` partitioned by ``arrival_state`` (``on_time`` or ``late``); returns (on time with
    ``event_time``, late with ``lateness_ms``) read back.
    """
    cols = readings.columns
    marked = with_mark(readings, allowance_ms, time, arrival, bucket)
    is_late = F.coalesce(F.col(time) <= F.col(MARK), F.lit(False))
    marked.select(
        *cols,
        F.when(is_late, F.col(MARK) + F.lit(allowance_ms) - F.col(time)).alias("lateness_ms"),
        F.when(is_late, F.lit("late")).otherwise(F.lit("on_time")).alias("arrival_state"),
    ).write.mode("errorifexists").partitionBy("arrival_state").parquet(path)
    out = readings.sparkSession.read.parquet(path)
    kept = out.where(F.col("arrival_state") == "on_time").select(
        *cols, F.timestamp_millis(F.col(time)).alias("event_time")
    )
    dropped = out.where(F.col("arrival_state") == "late").select(*cols, "lateness_ms")
    return kept, dropped


def window_averages(
    readings: DataFrame,
    path: str,
    window_ms: int = 600_000,
    allowance_ms: int = 5000,
    bucket: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Readings and mean temperature per sensor and window of event time, and what came too late.

    Windows start at whole multiples of ``window_ms``. A window closes once its end is at or
    behind the mark; readings that arrive for it later are set aside. All readings are written
    once under ``path``, partitioned by ``outcome`` (``counted`` or ``aside``). Returns
    ``id, window_start, readings, avg_temperature`` of the counted ones, null without a
    temperature, and the readings set aside.
    """
    cols = readings.columns
    start = F.col("timestamp") - F.pmod("timestamp", F.lit(window_ms))
    marked = with_mark(readings, allowance_ms, bucket=bucket)
    open_ = F.col(MARK).isNull() | (start + window_ms > F.col(MARK))
    marked.select(
        *cols, start.alias("window_start"), F.when(open_, "counted").otherwise("aside").alias("outcome")
    ).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    out = readings.sparkSession.read.parquet(path)
    averages = out.where("outcome = 'counted'").groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")
    )
    return averages, out.where("outcome = 'aside'").select(*cols)
