"""Printed lines of readings and slips."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidegate import schemas as S
from tidegate.functions.text import plain_double, reading_line, slip_line


def test_plain_double(spark):
    cases = {
        21.5: "21.5", -127.0: "-127.0", 1e-5: "0.00001", 1.5e7: "15000000.0",
        0.001: "0.001", 1.234e-7: "0.0000001234", -9.87654e12: "-9876540000000.0",
        12345678.9: "12345678.9", 0.0: "0.0",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t double")
    got = {r.t: r.s for r in df.select("t", plain_double(F.col("t")).alias("s")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_reading_line(spark):
    df = spark.createDataFrame([("th-004-00123", 1777852800000, 21.5, 0), ("x", 1, None, 0)], S.READING)
    lines = [r.l for r in df.select(reading_line(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("l")).collect()]
    assert lines == ["(th-004-00123, 1777852800000, 21.5)", "(x, 1, null)"]


def test_slip_line(spark):
    ts = dt.datetime(2026, 5, 4, 9, 5, 1, 999999)
    df = spark.createDataFrame(
        [(7, "ops ß", ts, None, None, "DICE21 ", D("1.50"), D("1.44"), D("5.00"), None, D("10.00"), 2)],
        S.SLIP,
    )
    line = df.select(slip_line().alias("l")).first().l
    assert line == (
        "BetSlip(id=7, createdDate=Mon May 04 09:05:01 UTC 2026, createdBy=ops ß, "
        "lastModifiedDate=null, lastModifiedBy=null, gameCode=DICE21 , odds=1.44, "
        "wagerAmount=10.00, initWagerAmount=1.50, payoffAmount=5.00, returnAmount=null, playerId=2)"
    )
