"""Slip versions and the audit of changes, on made-up slips and on the stored tables."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import rows_of
from tidegate import schemas as S
from tidegate.operators import history, replica
from tidegate.sources.tables import changes, slips

BLANK = dict.fromkeys(S.SLIP_COLUMNS)


def change(seq, op, before=None, after=None):
    source = {"db": "wager_core", "table": "bet_slip"}
    image = lambda values: None if values is None else {**BLANK, **values}
    return seq, json.dumps({"before": image(before), "after": image(after), "source": source, "op": op, "ts_ms": 10 * seq})


def tables(spark, snapshot, *log):
    rows = [tuple({**BLANK, **row}.values()) for row in snapshot]
    return spark.createDataFrame(rows, S.SLIP), spark.createDataFrame(list(log), S.CHANGE)


def told(df):
    return [(r.id, r.version, r.op, r.from_seq, r.until_seq, r.game_code) for r in df.orderBy("id", "version").collect()]


def test_a_late_change_splits_the_version_it_belongs_in(spark):
    root = tempfile.mkdtemp(prefix="history-")
    snap, log = tables(
        spark, [{"id": 1, "game_code": "a"}, {"id": 5_000_000, "game_code": "z"}],
        change(10, "u", {"id": 1}, {"id": 1, "game_code": "b"}), change(40, "d", {"id": 1}), change(50, "d", {"id": 2}),
    )
    history.extend_history(spark, root, snap, log)
    _, late = tables(
        spark, [], change(20, "u", {"id": 1}, {"id": 1, "game_code": "c"}), change(10, "u", {"id": 1}, {"id": 1, "game_code": "b"}),
        change(45, "c", None, {"id": 2, "game_code": "n"}), change(60, "c", None, {"id": 1, "game_code": "d"}),
    )
    out = history.extend_history(spark, root, snap, late)
    assert told(out) == [
        (1, 1, "r", None, 10, "a"), (1, 2, "u", 10, 20, "b"), (1, 3, "u", 20, 40, "c"), (1, 4, "c", 60, None, "d"),
        (2, 1, "c", 45, 50, "n"), (5_000_000, 1, "r", None, None, "z"),
    ]
    assert sorted(r.game_code for r in history.as_of(out, 25).collect()) == ["c", "z"]
    # Only the range of the changed ids was written anew, and nothing for known changes.
    assert [n for n in os.listdir(f"{root}/merge=000000000001") if n.startswith("range")] == ["range=0"]
    history.extend_history(spark, root, snap, late)
    assert len(os.listdir(root)) == 2


def test_history_in_parts_is_the_whole_history_and_ends_in_the_replica(spark, odd):
    snap, log = slips(spark, odd), changes(spark, odd)
    root = tempfile.mkdtemp(prefix="history-parts-")
    for part in range(3):
        out = history.extend_history(spark, root, snap, log.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == part))
    assert rows_of(map(tuple, out.collect())) == rows_of(map(tuple, history.slip_versions(snap, log).collect()))
    now = out.where("until_seq is null").select(*S.SLIP_COLUMNS)
    assert rows_of(map(tuple, now.collect())) == rows_of(map(tuple, replica.merge(snap, log).collect()))


def test_audit_finds_changes_that_do_not_fit(spark):
    full = {"id": 1, "game_code": "a", "odds": "1.50", "created_date": 1_000_000}
    snap, log = tables(
        spark, [{"id": 2}, {"id": 3}],
        change(1, "c", None, full), change(2, "c", None, full), change(3, "u", full, {**full, "odds": None}),
        change(4, "u", {**full, "odds": 1.5, "created_date": 2_000_000}, full), change(5, "d", full), change(6, "d", full),
        change(7, "u", full, full), change(8, "d", {"id": 2}), change(9, "c", None, {"id": 2}), change(10, "u", None, {"id": 3}),
        change(11, "x", None, {"id": 3}), change(12, "d", None, None),
    )
    got = [tuple(r) for r in history.audit_changes(snap, log).orderBy("seq").collect()]
    assert got == [
        (2, "c", 1, "exists", None), (4, "u", 1, "differs", "created_date,odds"), (6, "d", 1, "missing", None),
        (7, "u", 1, "missing", None), (10, "u", 3, "differs", "id"),
    ]
