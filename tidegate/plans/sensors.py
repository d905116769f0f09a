"""Sensor jobs: timed gates, deadlines, open spells, watermark and text lines.

Each job reads ``sensor_readings`` and/or ``gate_switches`` from a data folder.
The SQL constants state the same results for DuckDB; the gate SQL is written as
an ``EXISTS`` semi-join, a different route from the running-maximum plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.functions.text import reading_line
from tidegate.operators import gate, watermark
from tidegate.session import run_dir
from tidegate.sources.tables import readings, switches

READING_COLUMNS = ["id", "timestamp", "temperature", "received_ms"]


def timed_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings let through while a switch holds their sensor's gate open."""
    return gate.timed_gate(readings(spark, data_dir), switches(spark, data_dir)).select(
        *READING_COLUMNS
    )


def timed_gate_arrival_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate on the arrival clock: a reading passes if its gate is open when
    it arrives; its own timestamp is not consulted."""
    return gate.timed_gate(
        readings(spark, data_dir), switches(spark, data_dir), reading_time="received_ms"
    ).select(*READING_COLUMNS)


def gate_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per switch, the deadline its sensor's gate holds after it."""
    return gate.deadlines(switches(spark, data_dir)).select(
        "id", "timestamp", "duration_ms", "deadline", "open"
    )


def gate_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the merged spells during which its gate was open."""
    return gate.open_intervals(switches(spark, data_dir)).select(
        "id", "open_from", "open_until", "switches"
    )


def input_end(readings_df: DataFrame, switches_df: DataFrame) -> int:
    """The largest timestamp over readings and switches: the end of the input."""
    both = readings_df.select("timestamp").unionByName(switches_df.select("timestamp"))
    return both.agg(F.max("timestamp")).first()[0]


def gate_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gates still open after all input, with their deadline and open spell start.

    Every other gate has expired; the streaming form frees its state when its
    timer fires.
    """
    sw = switches(spark, data_dir)
    end = input_end(readings(spark, data_dir), sw)
    return gate.still_open(gate.open_intervals(sw), end).select("id", "deadline", "open_since")


def event_time_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings kept by a five-second disorder allowance, with their event time."""
    return watermark.on_time(readings(spark, data_dir), 5000).select(
        *READING_COLUMNS, "event_time"
    )


def late_reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings beyond the five-second allowance, with how late they were,
    written to their own table in the same pass that keeps the rest."""
    path = f"{run_dir(spark, 'late_reading_quarantine')}/readings"
    _, late = watermark.split_late(readings(spark, data_dir), path, 5000)
    return late.select(*READING_COLUMNS, "lateness_ms")


def sensor_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor and ten minutes of event time; readings that arrive after
    their window has closed are written to their own table."""
    path = f"{run_dir(spark, 'sensor_window_averages')}/readings"
    averages, _ = watermark.window_averages(readings(spark, data_dir), path)
    return averages


# A printed reading line: '(' id ', ' timestamp ', ' temperature ')'.
LINE_ID = r"^\((.*), -?[0-9]+, [^,]*\)$"


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as its printed line ``(id, timestamp, temperature)``,
    written as text files; returns the written lines with their sensor id."""
    path = f"{run_dir(spark, 'format_records')}/lines"
    r = readings(spark, data_dir)
    r.select(
        reading_line(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value")
    ).write.mode("errorifexists").text(path)
    text = spark.read.text(path)
    return text.select(F.regexp_extract("value", LINE_ID, 1).alias("id"), F.col("value").alias("line"))


def sensor_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed lines of the readings the gates let through."""
    passed = gate.timed_gate(readings(spark, data_dir), switches(spark, data_dir))
    return passed.select(
        "id", reading_line(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("line")
    )


def gate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, readings the gates let through, their share, and
    switches; sensors switched but never reporting show zero readings."""
    return gate.coverage(readings(spark, data_dir), switches(spark, data_dir)).select(
        "id", "readings", "passed", "passed_share", "switches"
    )


def gate_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spell that a gate stayed open: readings, temperatures and the longest silence."""
    return gate.session_report(readings(spark, data_dir), switches(spark, data_dir))


# --- Result SQL (DuckDB) -------------------------------------------------


def _gate_sql(reading_time: str) -> str:
    return f"""
SELECT r.id, r.timestamp, r.temperature, r.received_ms
FROM sensor_readings r
WHERE EXISTS (
  SELECT 1 FROM gate_switches s
  WHERE s.id = r.id AND s.duration_ms > 0
    AND s.timestamp <= r.{reading_time} AND r.{reading_time} < s.timestamp + s.duration_ms)
"""


TIMED_GATE_SQL = _gate_sql("timestamp")
TIMED_GATE_ARRIVAL_CLOCK_SQL = _gate_sql("received_ms")

GATE_DEADLINES_SQL = """
SELECT id, timestamp, duration_ms, deadline, deadline > timestamp AS open
FROM (
  SELECT *, MAX(timestamp + duration_ms) OVER (
      PARTITION BY id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS deadline
  FROM gate_switches WHERE duration_ms IS NOT NULL)
"""

# Spells: a switch opens a new spell when no earlier switch of the id (in
# start order) is still open at its start; spell number = count of such starts.
GATE_OPEN_INTERVALS_SQL = """
WITH s AS (
  SELECT id, timestamp AS a, timestamp + duration_ms AS b
  FROM gate_switches WHERE duration_ms > 0),
f AS (
  SELECT *, CASE WHEN MAX(b) OVER (PARTITION BY id ORDER BY a, b
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= a
                 THEN 0 ELSE 1 END AS starts
  FROM s),
g AS (
  SELECT *, SUM(starts) OVER (PARTITION BY id ORDER BY a, b, starts DESC
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM f)
SELECT id, MIN(a) AS open_from, MAX(b) AS open_until, COUNT(*) AS switches
FROM g GROUP BY id, spell
"""

GATE_EXPIRY_SQL = f"""
WITH i AS ({GATE_OPEN_INTERVALS_SQL}),
e AS (
  SELECT MAX(t) AS fin FROM (
    SELECT timestamp AS t FROM sensor_readings UNION ALL SELECT timestamp FROM gate_switches))
SELECT i.id, i.open_until AS deadline, i.open_from AS open_since
FROM i, e WHERE i.open_until > e.fin
"""

_MARKED_SQL = """
SELECT *, MAX(timestamp) OVER (ORDER BY received_ms
          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS mark
FROM sensor_readings
"""

EVENT_TIME_WATERMARK_SQL = f"""
SELECT id, timestamp, temperature, received_ms, make_timestamp(timestamp * 1000) AS event_time
FROM ({_MARKED_SQL}) WHERE mark IS NULL OR timestamp > mark
"""

LATE_READING_QUARANTINE_SQL = f"""
SELECT id, timestamp, temperature, received_ms, mark + 5000 - timestamp AS lateness_ms
FROM ({_MARKED_SQL}) WHERE timestamp <= mark
"""

_LINE_SQL = (
    "'(' || coalesce(id, 'null') || ', ' || coalesce(CAST(timestamp AS VARCHAR), 'null') || ', ' "
    "|| coalesce(CAST(temperature AS VARCHAR), 'null') || ')'"
)

FORMAT_RECORDS_SQL = f"SELECT id, {_LINE_SQL} AS line FROM sensor_readings"

SENSOR_GATE_SQL = f"SELECT id, {_LINE_SQL} AS line FROM ({TIMED_GATE_SQL})"

GATE_COVERAGE_SQL = f"""
WITH r AS (SELECT id, COUNT(*) AS readings FROM sensor_readings GROUP BY id),
p AS (SELECT id, COUNT(*) AS passed FROM ({TIMED_GATE_SQL}) GROUP BY id),
s AS (SELECT id, COUNT(*) AS switches FROM gate_switches WHERE duration_ms > 0 GROUP BY id),
ids AS (SELECT id FROM r UNION SELECT id FROM s)
SELECT ids.id, coalesce(r.readings, 0) AS readings, coalesce(p.passed, 0) AS passed,
       CASE WHEN coalesce(r.readings, 0) > 0
            THEN CAST(coalesce(p.passed, 0) AS DOUBLE) / r.readings END AS passed_share,
       coalesce(s.switches, 0) AS switches
FROM ids LEFT JOIN r ON r.id = ids.id LEFT JOIN p ON p.id = ids.id LEFT JOIN s ON s.id = ids.id
"""

# Arrivals at one time count together: none of them is earlier than another.
SENSOR_WINDOW_AVERAGES_SQL = """
WITH m AS (
  SELECT *, MAX(timestamp) OVER (ORDER BY received_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 5000 AS mark,
         CAST(floor(timestamp / 600000.0) AS BIGINT) * 600000 AS window_start
  FROM sensor_readings)
SELECT id, window_start, COUNT(*) AS readings, AVG(temperature) AS avg_temperature
FROM m
WHERE mark IS NULL OR window_start + 600000 > mark
GROUP BY id, window_start
"""

GATE_SESSION_REPORT_SQL = f"""
WITH s AS ({GATE_OPEN_INTERVALS_SQL}),
r AS (SELECT DISTINCT id, timestamp, temperature FROM sensor_readings),
t AS (
  SELECT s.id, open_from, open_until, r.timestamp,
         CASE WHEN NOT isnan(temperature) AND temperature <> -127.0 THEN temperature END AS degrees
  FROM s JOIN r ON r.id = s.id AND r.timestamp >= open_from AND r.timestamp < open_until),
g AS (
  SELECT *, timestamp - LAG(timestamp, 1, open_from) OVER (PARTITION BY id, open_from ORDER BY timestamp) AS gap FROM t),
a AS (
  SELECT id, open_from, COUNT(*) AS readings, MIN(degrees) AS low, MAX(degrees) AS high, AVG(degrees) AS mean,
         greatest(MAX(gap), MAX(open_until) - MAX(timestamp)) AS silence
  FROM g GROUP BY id, open_from)
SELECT s.id, s.open_from, s.open_until, coalesce(readings, 0) AS readings, low, high, mean,
       coalesce(silence, s.open_until - s.open_from) AS longest_silence_ms
FROM s LEFT JOIN a ON a.id = s.id AND a.open_from = s.open_from
"""
