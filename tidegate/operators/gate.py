"""Timed gates: a control stream of switches lets readings through per sensor.

A switch ``(id, timestamp, duration_ms)`` with a positive duration opens its
sensor from ``timestamp`` until ``timestamp + duration_ms`` (end excluded). A
later switch can extend a gate but never shorten it, and durations do not add.
A reading passes when some switch of its sensor covers its time; it passes once,
unchanged, however many switches cover it.

"Some switch covers t" is the same as "the largest deadline among switches that
started at or before t is after t". So the gate is a running maximum of
deadlines over switches and readings together, ordered by time with switches
first on ties, and no reading is ever paired with a switch. The running maximum
goes through the bucketed scan, so a sensor that sends a third of all readings
is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.operators.scan import Running, order_bucket, running

TIME = "_gate_time"
KIND = "_gate_kind"  # 0 switch, 1 reading: switches win ties
DEADLINE = "_gate_deadline"
OPEN_UNTIL = "_gate_open_until"


def time_bucket(df: DataFrame, column: str, target_rows: int = 2_000_000) -> Column:
    """Buckets over an epoch-ms column sized from the data."""
    return order_bucket(df, column, target_rows, on=TIME)


def gate_flags(
    readings: DataFrame,
    switches: DataFrame,
    key: str = "id",
    reading_time: str = "timestamp",
    switch_time: str = "timestamp",
    duration: str = "duration_ms",
    bucket: Column | None = None,
) -> DataFrame:
    """Every reading with ``passed``: whether a switch of its key held the gate
    open at the reading's time."""
    cols = readings.columns
    if bucket is None:
        bucket = time_bucket(readings, reading_time)
    data = readings.withColumn(TIME, F.col(reading_time)).withColumn(KIND, F.lit(1))
    control = switches.where(F.col(duration) > 0).select(
        F.col(key).alias(key),
        F.col(switch_time).alias(TIME),
        F.lit(0).alias(KIND),
        (F.col(switch_time) + F.col(duration)).alias(DEADLINE),
    )
    both = data.unionByName(control, allowMissingColumns=True)
    scanned = running(
        both, [key], [TIME, KIND], bucket, [Running(OPEN_UNTIL, "max", F.col(DEADLINE))]
    )
    passed = F.coalesce(F.col(OPEN_UNTIL) > F.col(TIME), F.lit(False))
    return scanned.where(F.col(KIND) == 1).select(*cols, passed.alias("passed"))


def timed_gate(
    readings: DataFrame,
    switches: DataFrame,
    key: str = "id",
    reading_time: str = "timestamp",
    switch_time: str = "timestamp",
    duration: str = "duration_ms",
    bucket: Column | None = None,
) -> DataFrame:
    """Readings whose time lies in ``[start, start + duration)`` of a switch of
    the same key with a positive duration; one output row per passing reading,
    with the reading's own columns."""
    flags = gate_flags(readings, switches, key, reading_time, switch_time, duration, bucket)
    return flags.where(F.col("passed")).drop("passed")


def coverage(
    readings: DataFrame, switches: DataFrame, key: str = "id", duration: str = "duration_ms"
) -> DataFrame:
    """Per key: readings, readings let through, their share, and switches with a
    positive duration. Keys that are switched but never report appear with zero
    readings. Both sides are aggregated before they meet, so the join is between
    two tables of one row per key."""
    flags = gate_flags(readings, switches, key, duration=duration)
    seen = flags.groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("passed"), F.lit(1))).alias("passed"),
    )
    opened = switches.where(F.col(duration) > 0).groupBy(key).agg(
        F.count(F.lit(1)).alias("switches")
    )
    both = seen.join(opened, [key], "full_outer")
    readings_n = F.coalesce(F.col("readings"), F.lit(0))
    passed_n = F.coalesce(F.col("passed"), F.lit(0))
    return both.select(
        key,
        readings_n.alias("readings"),
        passed_n.alias("passed"),
        F.when(readings_n > 0, passed_n / readings_n).alias("passed_share"),
        F.coalesce(F.col("switches"), F.lit(0)).alias("switches"),
    )


def deadlines(
    switches: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    duration: str = "duration_ms",
    bucket: Column | None = None,
) -> DataFrame:
    """Per switch with a duration: the deadline its key holds after it.

    ``deadline`` is the largest ``timestamp + duration_ms`` over the key's
    switches at or before this one (ties in); ``open`` is ``deadline > timestamp``.
    """
    rows = switches.where(F.col(duration).isNotNull()).withColumn(TIME, F.col(time))
    if bucket is None:
        bucket = time_bucket(switches, time)
    out = running(
        rows,
        [key],
        [TIME],
        bucket,
        [Running("deadline", "max", F.col(time) + F.col(duration))],
        frame="range",
    )
    return out.withColumn("open", F.col("deadline") > F.col(time)).drop(TIME)


def open_intervals(
    switches: DataFrame,
    key: str = "id",
    time: str = "timestamp",
    duration: str = "duration_ms",
    bucket: Column | None = None,
) -> DataFrame:
    """Per key, maximal spells ``[open_from, open_until)`` during which the gate
    was open; overlapping or touching intervals merge. ``switches`` counts the
    switch rows in each spell."""
    rows = switches.where(F.col(duration) > 0).select(
        F.col(key).alias(key),
        F.col(time).alias(TIME),
        (F.col(time) + F.col(duration)).alias("_end"),
    )
    if bucket is None:
        bucket = time_bucket(switches, time)
    # A switch starts a new spell when it begins after every earlier one ended.
    before = running(
        rows, [key], [TIME, "_end"], bucket, [Running("_prev_end", "max", F.col("_end"))],
        frame="rows_before",
    )
    starts = before.withColumn(
        "_starts", F.col("_prev_end").isNull() | (F.col(TIME) > F.col("_prev_end"))
    )
    # Each switch belongs to the latest spell start at or before it.
    spells = running(
        starts, [key], [TIME, "_end"], bucket,
        [Running("open_from", "max", F.when(F.col("_starts"), F.col(TIME)))],
    )
    return spells.groupBy(key, "open_from").agg(
        F.max("_end").alias("open_until"), F.count(F.lit(1)).alias("switches")
    )


#: What a probe sends instead of a temperature when it fails.
FAULT = -127.0


def session_report(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Per open spell of each sensor, what was measured and the longest time without a reading.

    A reading sent again (same id, timestamp and temperature) counts once. Temperatures that are
    null, not a number or the probe's fault code do not enter the figures. The longest silence
    reaches from the opening over all readings to the closing of the gate.
    """
    spells = open_intervals(switches).select("id", "open_from", "open_until")
    once = readings.select("id", "timestamp", "temperature").distinct()
    starts = spells.select(
        "id", F.col("open_from").alias(TIME), F.lit(0).alias(KIND), F.struct("open_from", "open_until").alias("spell")
    )
    both = once.withColumn(TIME, F.col("timestamp")).withColumn(KIND, F.lit(1)).unionByName(starts, allowMissingColumns=True)
    # The latest spell that began, and the reading or opening just before.
    placed = running(
        both, ["id"], [TIME, KIND], time_bucket(readings, "timestamp"),
        [Running("_spell", "last", F.col("spell")), Running("_before", "max", F.col(TIME))], "rows_before",
    ).where((F.col(KIND) == 1) & (F.col(TIME) < F.col("_spell.open_until")))
    degrees = F.when(~F.isnan("temperature") & (F.col("temperature") != FAULT), F.col("temperature"))
    told = placed.groupBy("id", F.col("_spell.open_from").alias("open_from")).agg(
        F.count(F.lit(1)).alias("readings"), F.min(degrees).alias("min_temperature"),
        F.max(degrees).alias("max_temperature"), F.avg(degrees).alias("avg_temperature"),
        F.max(F.col(TIME) - F.col("_before")).alias("gap"), F.max(TIME).alias("last"),
    )
    to_end = F.col("open_until") - F.coalesce("last", "open_from")
    return spells.join(told, ["id", "open_from"], "left").select(
        "id", "open_from", "open_until", F.coalesce("readings", F.lit(0)).alias("readings"),
        "min_temperature", "max_temperature", "avg_temperature", F.greatest("gap", to_end).alias("longest_silence_ms"),
    )


def still_open(intervals: DataFrame, end: int, key: str = "id") -> DataFrame:
    """Gates open after time ``end``: the spell that outlasts it, per key.

    ``deadline`` is the key's final deadline and ``open_since`` the start of its
    current open spell. Every other gate has expired.
    """
    return intervals.where(F.col("open_until") > F.lit(end)).select(
        key, F.col("open_until").alias("deadline"), F.col("open_from").alias("open_since")
    )
