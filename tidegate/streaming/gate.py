"""Timed gates over two live streams, readings and switches.

Event-time gate (``GateTables``). Readings and switches may come in any order, however far
apart. Each batch judges its readings by all switches so far, and keeps those that do not
pass. When a switch arrives later, the kept readings of its sensors and hours are judged
again: one passes now if the new switches cover it and no earlier one did. Both steps are the
batch gate's running maximum, so no reading meets a switch in a pair and none goes through
Python.

Expiry (``gate_expiry``). Each sensor keeps its open spells, normally one, with one
replaceable event-time timer at the first deadline; when the clock reaches it, the spell
is cleared, so a later switch opens the gate anew. The clock is the slower of the two
streams, less the ``DISORDER`` allowed within each; readings only move it.

Wall clock (``timed_gate_wall_clock``). Switches open gates from the moment they
reach the job on the machine's clock; the result depends on timing and is not
reproducible.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidegate import schemas as S
from tidegate.operators import gate
from tidegate.streaming.sources import path_exists
from tidegate.streaming.state import use_rocksdb

KIND = "_kind"  # 0 switch, 1 reading
GATE_INPUT = T.StructType(
    list(S.READING.fields)
    + [T.StructField("duration_ms", T.LongType()), T.StructField(KIND, T.IntegerType())]
)
INPUT_COLUMNS = [f.name for f in GATE_INPUT.fields]
READING_COLUMNS = [f.name for f in S.READING.fields]
#: How far behind the latest of its stream a reading or switch may arrive before its gate expires.
DISORDER = "1 day"
#: Readings that did not pass are kept in folders of so much event time.
SLICE_MS = 3_600_000
SPELL = T.StructType(
    [T.StructField("open_from", T.LongType()), T.StructField("open_until", T.LongType())]
)


def clocked(rows: DataFrame, disorder: str) -> DataFrame:
    """Let ``timestamp`` move this stream's clock; the slower stream's clock counts."""
    return rows.withColumn("_clock", F.timestamp_millis("timestamp")).withWatermark("_clock", disorder)


def tagged(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Readings and switches as one stream of gate events."""
    r = readings.select(*READING_COLUMNS, F.lit(None).cast("long").alias("duration_ms"), F.lit(1).alias(KIND))
    s = switches.select(
        "id", "timestamp", F.lit(None).cast("double").alias("temperature"),
        F.lit(None).cast("long").alias("received_ms"), "duration_ms", F.lit(0).alias(KIND),
    )
    return r.unionByName(s)


# --- Event time ----------------------------------------------------------------


class GateTables:
    """The gate's readings and switches as tables under ``root``, one part per batch.

    ``switches`` holds the switches with a positive duration; ``judged`` the readings as they
    were judged on arrival, ``passed`` or not; ``late`` those that a later switch let through.
    What a batch writes replaces what a stopped attempt at it left.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Judge one batch of ``tagged`` rows; the function for ``foreachBatch``."""
        batch.persist()
        try:
            opened = batch.where((F.col(KIND) == 0) & (F.col("duration_ms") > 0)).select(*S.SWITCH.names)
            opened.write.mode("overwrite").parquet(f"{self.root}/switches/batch={batch_id}")
            arrived = batch.where(F.col(KIND) == 1).select(*READING_COLUMNS)
            low, high = arrived.agg(F.min("timestamp"), F.max("timestamp")).first()
            flags = gate.gate_flags(arrived, self._switches(batch_id + 1, low, high))
            judged = flags.withColumn("slice", F.floor(F.col("timestamp") / SLICE_MS))
            judged.write.mode("overwrite").partitionBy("passed", "slice").parquet(f"{self.root}/judged/batch={batch_id}")
        finally:
            batch.unpersist()
        self._judge_again(batch_id)

    def _switches(self, before: int, low: int | None, high: int | None) -> DataFrame:
        """Switches of earlier batches that hold a gate open at some time from ``low`` to ``high``."""
        known = self.spark.read.schema("id string, timestamp long, duration_ms long, batch long").parquet(f"{self.root}/switches")
        reach = (F.col("timestamp") <= high) & (F.col("timestamp") + F.col("duration_ms") > low)
        return known.where((F.col("batch") < before) & reach).select(*S.SWITCH.names)

    def _judge_again(self, batch_id: int) -> None:
        new = self.spark.read.schema(S.SWITCH).parquet(f"{self.root}/switches/batch={batch_id}")
        low, high = new.agg(F.min("timestamp"), F.max(F.col("timestamp") + F.col("duration_ms"))).first()
        if low is None:
            return
        kept = self._judged().where(
            (F.col("batch") < batch_id) & ~F.col("passed") & F.col("slice").between(low // SLICE_MS, high // SLICE_MS)
        )
        near = kept.join(new.select("id").distinct(), "id", "left_semi").select(*READING_COLUMNS)
        covered = gate.timed_gate(near, new)
        fresh = gate.gate_flags(covered, self._switches(batch_id, low, high)).where(~F.col("passed"))
        fresh.select(*READING_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/late/batch={batch_id}")

    def _judged(self) -> DataFrame:
        kind = f"{S.READING.toDDL()}, batch long, passed boolean, slice long"
        return self.spark.read.schema(kind).parquet(f"{self.root}/judged")

    def _late(self) -> DataFrame:
        kind = f"{S.READING.toDDL()}, batch long"
        if not path_exists(self.spark, f"{self.root}/late"):
            return self.spark.createDataFrame([], kind)
        return self.spark.read.schema(kind).parquet(f"{self.root}/late")

    def passed(self) -> DataFrame:
        """All readings let through so far, each once."""
        return self._judged().where("passed").select(*READING_COLUMNS).unionByName(self._late().drop("batch"))

    def passed_in(self, batch_id: int) -> DataFrame:
        """The readings that one batch let through."""
        one = F.col("batch") == batch_id
        at_once, late = self._judged().where(one & F.col("passed")), self._late().where(one)
        return at_once.select(*READING_COLUMNS).unionByName(late.drop("batch"))


# --- Expiry --------------------------------------------------------------------


def merge_spells(spells: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open intervals as sorted, disjoint spells; touching ones merge."""
    out: list[list[int]] = []
    for a, b in sorted(spells):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def new_spells(switches: pd.DataFrame) -> list[tuple[int, int]]:
    """The spells that switches with a positive duration open."""
    open_from = switches.loc[switches["duration_ms"] > 0, "timestamp"].astype("int64")
    length = switches.loc[switches["duration_ms"] > 0, "duration_ms"].astype("int64")
    return [(int(a), int(a + d)) for a, d in zip(open_from, length)]


def set_timer(handle: StatefulProcessorHandle, times: list[int]) -> None:
    """Replace the key's timer by one at the earliest of ``times``."""
    for old in handle.listTimers():
        handle.deleteTimer(old)
    if times:
        handle.registerTimer(min(times))


EXPIRY_OUTPUT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("deadline", T.LongType()),
        T.StructField("open_since", T.LongType()),
    ]
)


class GateExpiry(StatefulProcessor):
    """Per sensor: its open spells and one replaceable timer at the first deadline."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spells = handle.getListState("spells", SPELL)

    def _events(self, key, event: str, spells: list[tuple[int, int]]) -> pd.DataFrame:
        rows = [(key[0], event, until, since) for since, until in spells]
        return pd.DataFrame(rows, columns=[f.name for f in EXPIRY_OUTPUT])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        pdf.columns = ["id", "timestamp", "duration_ms"]
        new = new_spells(pdf)
        if not new:
            return
        known = [tuple(s) for s in self.spells.get()] if self.spells.exists() else []
        spells = merge_spells(known + new)
        self.spells.clear()
        self.spells.put(spells)
        set_timer(self.handle, [until for _, until in spells])
        yield self._events(key, "open", spells[-1:])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        clock = timerValues.getCurrentWatermarkInMs()
        spells = [tuple(s) for s in self.spells.get()] if self.spells.exists() else []
        left = [s for s in spells if s[1] > clock]
        self.spells.clear()
        if left:
            self.spells.put(left)
        set_timer(self.handle, [until for _, until in left])
        yield self._events(key, "closed", [s for s in spells if s[1] <= clock])

    def close(self) -> None:
        pass


def gate_events(readings: DataFrame, switches: DataFrame, disorder: str = DISORDER) -> DataFrame:
    """Open and close events of each sensor's gate on the event-time clock.

    A gate whose deadline the clock reaches closes, and its state is cleared.
    """
    use_rocksdb(readings.sparkSession)
    # A reading moves its stream's clock and then goes no further: no clock is null.
    clock = clocked(readings, disorder).where(F.col("_clock").isNull())
    opened = clocked(switches, disorder)
    both = clock.select("id", "timestamp", F.lit(0).cast("long").alias("duration_ms")).unionByName(
        opened.select("id", "timestamp", F.coalesce("duration_ms", F.lit(0)).alias("duration_ms"))
    )
    return both.groupBy("id").transformWithStateInPandas(GateExpiry(), EXPIRY_OUTPUT, "Append", "EventTime")


# --- Wall clock --------------------------------------------------------------


#: Readings of a sensor that wait for a switch of the same batch; beyond so many bytes on disk.
HELD_BYTES = 16 << 20
HELD = pa.schema([("id", pa.string()), ("timestamp", pa.int64()), ("temperature", pa.float64()), ("received_ms", pa.int64())])


class WallClockGate(StatefulProcessor):
    """Per sensor: a deadline on the machine clock; a timer clears it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.deadline = handle.getValueState("deadline", T.StructType([T.StructField("at", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        known = until = self.deadline.get()[0] if self.deadline.exists() else now
        # Readings that come before the switch that lets them through wait, on disk if they are many.
        with tempfile.SpooledTemporaryFile(HELD_BYTES) as file:
            with pa.ipc.new_stream(file, HELD, options=pa.ipc.IpcWriteOptions(compression="lz4")) as held:
                for pdf in rows:
                    pdf.columns = INPUT_COLUMNS
                    lengths = pdf.loc[(pdf[KIND] == 0) & (pdf["duration_ms"] > 0), "duration_ms"]
                    until = max([until, *(now + int(length) for length in lengths)])
                    readings = pdf.loc[pdf[KIND] == 1, READING_COLUMNS]
                    if now < until:
                        yield readings
                    else:
                        held.write_batch(pa.RecordBatch.from_pandas(readings, HELD, preserve_index=False))
            if until > known:
                self.deadline.update((until,))
                set_timer(self.handle, [until])
            if now < until:
                file.seek(0)
                for batch in pa.ipc.open_stream(file):
                    yield batch.to_pandas()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.deadline.clear()
        return iter([])

    def close(self) -> None:
        pass


def wall_clock_gate(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Readings passed while a switch, timed on arrival at the job, holds the gate."""
    use_rocksdb(readings.sparkSession)
    return (
        tagged(readings, switches)
        .groupBy("id")
        .transformWithStateInPandas(WallClockGate(), S.READING, "Append", "ProcessingTime")
    )
