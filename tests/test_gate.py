"""Timed gate goldens: closed start, ties, extension without shortening, expiry."""

from __future__ import annotations

import weakref
from types import SimpleNamespace

import pandas as pd
import pytest

from tidegate import schemas as S
from tidegate.operators import gate, watermark
from tidegate.operators.gate import TIME
from tidegate.operators.scan import int_bucket
from tidegate.streaming.gate import INPUT_COLUMNS, WallClockGate

SWITCHES = [
    ("sensor_2", 1000, 10000),
    ("sensor_7", 1000, 60000),
    ("sensor_2", 2000, 1000),
    ("sensor_2", 10000, 5000),
    ("sensor_2", 20000, 1000),
    ("sensor_2", 30000, 0),
    ("sensor_2", 30000, -5),
    ("sensor_2", 30000, None),
]

# (id, timestamp, forwarded)
READINGS = [
    ("sensor_2", 500, False),
    ("sensor_2", 1000, True),
    ("sensor_2", 2500, True),
    ("sensor_2", 5000, True),
    ("sensor_2", 14999, True),
    ("sensor_2", 15000, False),
    ("sensor_2", 20500, True),
    ("sensor_2", 30000, False),
    ("sensor_3", 5000, False),
    ("sensor_7", 60999, True),
    ("sensor_7", 61000, False),
]


def _frames(spark):
    sw = spark.createDataFrame(SWITCHES, S.SWITCH)
    rd = spark.createDataFrame(
        [(i, t, 20.5, t + 10) for i, t, _ in READINGS] + [("sensor_2", 2500, 20.5, 2510)],
        S.READING,
    )
    return rd, sw


@pytest.mark.parametrize("width", [1, 700, 5000, 10**9])
def test_gate_goldens(spark, width):
    rd, sw = _frames(spark)
    out = gate.timed_gate(rd, sw, bucket=int_bucket(TIME, width)).collect()
    got = sorted((r.id, r.timestamp) for r in out)
    want = sorted([(i, t) for i, t, f in READINGS if f] + [("sensor_2", 2500)])
    assert got == want


def test_deadlines_only_move_later(spark):
    _, sw = _frames(spark)
    out = gate.deadlines(sw, bucket=int_bucket(TIME, 3000)).collect()
    got = sorted((r.id, r.timestamp, r.duration_ms, r.deadline) for r in out)
    assert ("sensor_2", 2000, 1000, 11000) in got
    assert ("sensor_2", 10000, 5000, 15000) in got
    assert ("sensor_2", 20000, 1000, 21000) in got
    # Zero and negative durations are kept as rows; the gate stays as it was.
    assert ("sensor_2", 30000, -5, 30000) in got and len(got) == 7


def test_open_intervals_merge_and_expiry(spark):
    _, sw = _frames(spark)
    spells = gate.open_intervals(sw, bucket=int_bucket(TIME, 4000)).collect()
    got = sorted((r.id, r.open_from, r.open_until, r.switches) for r in spells)
    assert got == [
        ("sensor_2", 1000, 15000, 3),
        ("sensor_2", 20000, 21000, 1),
        ("sensor_7", 1000, 61000, 1),
    ]
    still = gate.still_open(gate.open_intervals(sw), 20500).collect()
    assert sorted((r.id, r.deadline, r.open_since) for r in still) == [
        ("sensor_2", 21000, 20000),
        ("sensor_7", 61000, 1000),
    ]


def test_touching_intervals_merge(spark):
    sw = spark.createDataFrame([("a", 0, 10), ("a", 10, 5), ("a", 16, 1)], S.SWITCH)
    got = sorted((r.open_from, r.open_until, r.switches) for r in gate.open_intervals(sw).collect())
    assert got == [(0, 15, 2), (16, 17, 1)]


@pytest.mark.parametrize("width", [1, 40, 10**6])
def test_watermark_batches(spark, width):
    # Arrival batches as event times in seconds: 100, 98, 99 then 90, then 90, 95, 96.
    rows = [("s", t * 1000, 1.0, arrival) for arrival, t in
            [(1, 100), (1, 98), (1, 99), (2, 90), (3, 90), (3, 95), (3, 96), (4, 94)]]
    rd = spark.createDataFrame(rows, S.READING)
    b = int_bucket("received_ms", width)
    kept = sorted((r.received_ms, r.timestamp) for r in watermark.on_time(rd, 5000, bucket=b).collect())
    late = sorted((r.received_ms, r.timestamp, r.lateness_ms) for r in watermark.late(rd, 5000, bucket=b).collect())
    assert kept == [(1, 98000), (1, 99000), (1, 100000), (3, 96000)]
    assert late == [(2, 90000, 10000), (3, 90000, 10000), (3, 95000, 5000), (4, 94000, 6000)]


class _Handle:
    """The state of one sensor, without a running stream."""

    def __init__(self):
        self.value, self.timers = None, []
        self.listTimers = lambda: list(self.timers)
        self.deleteTimer = self.timers.remove
        self.registerTimer = self.timers.append

    def getValueState(self, name, schema):
        return SimpleNamespace(
            exists=lambda: self.value is not None,
            get=lambda: self.value,
            update=lambda value: setattr(self, "value", value),
        )


@pytest.mark.parametrize("switch_at", [0, 7, 19, None])
def test_wall_clock_gate_does_not_gather_a_sensors_readings(switch_at):
    refs, most = [], 0

    def chunks():
        nonlocal most
        for i in range(20):
            rows = [("s", 10 * i + j, 20.5, i, None, 1) for j in range(3)]
            rows += [("s", 0, None, None, 5000, 0)] if i == switch_at else []
            chunk = pd.DataFrame(rows, columns=INPUT_COLUMNS)
            refs.append(weakref.ref(chunk))
            most = max(most, sum(ref() is not None for ref in refs))
            yield chunk
            del chunk

    handle, judge = _Handle(), WallClockGate()
    judge.init(handle)
    clock = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: 1000)
    passed = sorted(int(t) for out in judge.handleInputRows(("s",), chunks(), clock) for t in out["timestamp"])
    assert passed == ([] if switch_at is None else [10 * i + j for i in range(20) for j in range(3)])
    assert handle.timers == ([] if switch_at is None else [6000])
    assert most <= 3
