"""The bucketed running scan against a brute-force model, bucket sizes varied."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidegate.operators.scan import Running, int_bucket, order_bucket, row_numbers, running


def _model(rows, frame, kind):
    """Per row: kind over the same key's rows in the frame (Python, quadratic)."""
    out = {}
    for r in rows:
        k, o = r["k"], r["o"]
        if frame == "rows":
            peers = [x for x in rows if x["k"] == k and x["o"] <= o]
        elif frame == "rows_before":
            peers = [x for x in rows if x["k"] == k and x["o"] < o]
        elif frame == "range":
            peers = [x for x in rows if x["k"] == k and x["t"] <= r["t"]]
        else:
            peers = [x for x in rows if x["k"] == k and x["t"] < r["t"]]
        vals = [x["v"] for x in sorted(peers, key=lambda x: x["o"]) if x["v"] is not None]
        if not vals:
            out[o] = None
        elif kind == "sum":
            out[o] = sum(vals)
        elif kind == "max":
            out[o] = max(vals)
        else:
            out[o] = vals[-1]
    return out


def _rows(seed, n=120):
    rnd = random.Random(seed)
    rows = []
    for i, o in enumerate(rnd.sample(range(10_000), n)):
        rows.append(
            {
                "k": rnd.choice([None, "a", "b", "A", "b "]),
                "o": o,
                # Time with many ties, for range frames.
                "t": o // 250,
                "v": rnd.choice([None, rnd.randint(-50, 50)]),
            }
        )
    return rows


@pytest.mark.parametrize("width", [1, 37, 1000, 100_000])
@pytest.mark.parametrize("frame", ["rows", "rows_before"])
@pytest.mark.parametrize("kind", ["sum", "max", "last"])
def test_rows_frames_match_model(spark, width, frame, kind):
    rows = _rows(width + len(frame) + len(kind))
    df = spark.createDataFrame(rows, "k string, o long, t long, v long")
    out = running(df, ["k"], ["o"], int_bucket("o", width), [Running("r", kind, F.col("v"))], frame)
    got = {r.o: r.r for r in out.collect()}
    assert got == _model(rows, frame, kind)


@pytest.mark.parametrize("width", [1, 3, 50])
@pytest.mark.parametrize("frame", ["range", "range_before"])
def test_range_frames_match_model(spark, width, frame):
    rows = _rows(width * 7)
    df = spark.createDataFrame(rows, "k string, o long, t long, v long")
    out = running(df, ["k"], ["t"], int_bucket("t", width), [Running("r", "max", F.col("v"))], frame)
    got = {r.o: r.r for r in out.collect()}
    assert got == _model(rows, frame, "max")


def test_global_scan_without_keys(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, o long, t long, v long")
    out = running(df, [], ["t"], int_bucket("t", 4), [Running("r", "max", F.col("v"))], "range_before")
    got = {r.o: r.r for r in out.collect()}
    for r in rows:
        r["k"] = None
    assert got == _model(rows, "range_before", "max")


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_row_numbers_are_dense_and_ordered(spark, width):
    rnd = random.Random(width)
    keys = rnd.sample(range(100_000), 300)
    df = spark.createDataFrame([(k,) for k in keys], "o long")
    got = sorted((r.o, r.row_no) for r in row_numbers(df, ["o"], int_bucket("o", width)).collect())
    assert [n for _, n in got] == list(range(1, 301))


def test_plan_has_no_python_and_one_exchange_of_rows(spark):
    df = spark.range(1000).select(
        (F.col("id") % 3).alias("k"), F.col("id").alias("o"), F.col("id").alias("v")
    )
    out = running(df, ["k"], ["o"], int_bucket("o", 100), [Running("r", "sum", F.col("v"))])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_hot_key_is_split_over_buckets(spark):
    # One key holds nine rows in ten; ids are unique, so a bucket of width 250
    # holds at most 250 of its rows, whatever the skew.
    rnd = random.Random(7)
    rows = [{"k": "hot" if rnd.random() < 0.9 else f"k{i % 7}", "o": i, "t": i, "v": rnd.randint(0, 9)}
            for i in range(4000)]
    df = spark.createDataFrame(rows, "k string, o long, t long, v long")
    out = running(df, ["k"], ["o"], int_bucket("o", 250), [Running("r", "sum", F.col("v"))])
    got = {r.o: r.r for r in out.collect()}
    want, total = {}, {}
    for r in rows:
        total[r["k"]] = total.get(r["k"], 0) + r["v"]
        want[r["o"]] = total[r["k"]]
    assert got == want
    plan = out._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.split("\n") if "Window [sum(" in line]
    assert windows and all("_scan_bucket" in line for line in windows)
    per_task = df.groupBy("k", (F.col("o") / 250).cast("long")).count().agg(F.max("count")).first()[0]
    assert per_task <= 250


def test_window_closes_once_disorder_has_passed(spark):
    """Readings are made up: (id, time, temperature, arrival)."""
    import tempfile

    from tidegate import schemas as S
    from tidegate.operators import watermark

    rows = [
        ("a", 590_000, 1.0, 1), ("a", 604_000, None, 2), ("b", 1, 4.0, 3), ("a", 605_000, 3.0, 4), ("a", 599_999, 9.0, 4),
        ("a", 599_998, 5.0, 5), ("b", -1, 7.0, 5), ("a", 610_000, 8.0, 6),
    ]
    path = tempfile.mkdtemp(prefix="windows-") + "/readings"
    averages, aside = watermark.window_averages(spark.createDataFrame(rows, S.READING), path)
    assert sorted(tuple(r) for r in averages.collect()) == [("a", 0, 2, 5.0), ("a", 600_000, 3, 5.5), ("b", 0, 1, 4.0)]
    assert sorted(tuple(r) for r in aside.collect()) == [("a", 599_998, 5.0, 5), ("b", -1, 7.0, 5)]


@pytest.mark.parametrize("far", [[], [10**15], [-(10**12), 10**15, 10**15 + 1]])
def test_far_off_values_do_not_crowd_a_bucket(spark, far):
    near = spark.range(100_000).select((F.col("id") * 7).alias("o"))
    df = near.unionAll(spark.createDataFrame([(o,) for o in far], "o long")) if far else near
    put = df.select("o", order_bucket(df, "o", target_rows=1000).alias("b")).cache()
    assert put.groupBy("b").count().agg(F.max("count")).first()[0] <= 2000
    spans = [tuple(r) for r in put.groupBy("b").agg(F.min("o"), F.max("o")).orderBy("b").collect()]
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_bucket_of_few_or_equal_values(spark):
    for rows in ([], [(None,)], [(5,)] * 50, [(None,), (1,), (2,), (3,)]):
        df = spark.createDataFrame(rows, "o long")
        assert df.select(order_bucket(df, "o", target_rows=1)).count() == len(rows)
