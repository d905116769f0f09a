"""Streams equal batch for any split of the input into arrivals, across restarts."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest

from pyspark.sql import functions as F
from tidegate.operators import replica
from tidegate.sources.tables import changes, slips, switches


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _land(df, key, cuts, folder):
    """Write ``df`` as one file per key range, range after range."""
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col(key) >= lo)
        if hi is not None:
            part = part.where(F.col(key) < hi)
        part.coalesce(1).sortWithinPartitions(key).write.parquet(f"{folder}/part={i:03d}")
        yield i


def test_replica_merge_continues_and_reruns_unchanged(spark, odd):
    snap, log = slips(spark, odd), changes(spark, odd)
    root = tempfile.mkdtemp(prefix="replica-")
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    replica.merge_into(spark, root, snap, log.where(F.col("seq") <= mid))
    full = replica.merge_into(spark, root, snap, log)
    assert _rows(full) == _rows(replica.merge(snap, log))
    again = replica.merge_into(spark, root, snap, log)
    assert _rows(again) == _rows(full)
    assert len(os.listdir(f"{root}/data")) == 2


def test_replica_applies_changes_that_arrive_late(spark, odd):
    snap, log = slips(spark, odd), changes(spark, odd)
    root = tempfile.mkdtemp(prefix="late-replica-")
    late = F.col("seq") % 3 == 0
    replica.merge_into(spark, root, snap, log.where(~late))
    merged = replica.merge_into(spark, root, snap, log.where(late))
    assert _rows(merged) == _rows(replica.merge(snap, log))


def test_ordered_export_files_follow_seq(spark, odd):
    from tidegate.plans import exports

    root = tempfile.mkdtemp(prefix="export-")
    described = exports.export_log(changes(spark, odd), f"{root}/log", partitions=5)
    names = sorted(n for n in os.listdir(f"{root}/log") if n.startswith("part-"))
    assert len(names) > 1
    lines = []
    for name in names:
        with open(f"{root}/log/{name}", encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    rows = sorted(described.collect(), key=lambda r: r.line_no)
    assert lines == [r.value for r in rows]
    assert [r.seq for r in rows] == sorted(r.seq for r in rows)


def test_archive_starts_with_snapshot_envelopes(spark, sf):
    from tidegate.plans import exports

    root = tempfile.mkdtemp(prefix="archive-")
    out = exports.export_archive(slips(spark, sf), changes(spark, sf), f"{root}/a", partitions=3)
    rows = sorted(out.collect(), key=lambda r: r.line_no)
    n = slips(spark, sf).count()
    assert all(r.seq is None and json.loads(r.value)["op"] == "r" for r in rows[:n])
    assert all(r.seq is not None for r in rows[n:])


def _interleave(df, key, folder, files=3):
    """Write ``df`` as files whose keys interleave, so each file reaches over all keys."""
    for i in range(files):
        part = df.where(F.pmod(F.xxhash64(key), F.lit(files)) == i)
        part.coalesce(1).write.parquet(f"{folder}/part={i:03d}")
        yield i


def _slip_changes(rows):
    """Change rows with made-up slips: (seq, id, player, stake, return)."""
    for seq, id_, player, stake, paid in rows:
        after = {"id": id_, "player_id": player, "game_code": "g", "init_wager_amount": stake, "return_amount": paid}
        source = {"db": "wager_core", "table": "bet_slip"}
        yield seq, json.dumps({"before": None, "after": after, "source": source, "op": "c", "ts_ms": 1})


def _sensor_files(spark, folder, rows, schema):
    """One file per list of rows, in order; the values are made up for the test."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def test_replica_ignores_a_half_written_version(spark, odd):
    snap, log = slips(spark, odd), changes(spark, odd)
    root = tempfile.mkdtemp(prefix="half-replica-")
    # Rows of a version whose position was never written.
    snap.limit(3).write.parquet(f"{root}/data/v=000000000001")
    assert _rows(replica.merge_into(spark, root, snap, log)) == _rows(replica.merge(snap, log))
