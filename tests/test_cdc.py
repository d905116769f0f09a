"""Change envelopes: decoding edge cases, quarantine and the export round trip."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal as D

from pyspark.sql import functions as F

from tidegate import schemas as S
from tidegate.sources import cdc

# A made-up envelope in the captured table's format, for these tests only.
IMAGE = {
    "id": 0, "created_by": "", "created_date": 1704067200123456, "last_modified_by": "",
    "last_modified_date": 1704067200123456, "game_code": "HILO", "init_wager_amount": "5.00",
    "odds": "1.44", "payoff_amount": "5.00", "return_amount": "20.00",
    "wager_amount": "10.00", "player_id": 2,
}
SOURCE = {"db": "wager_core", "table": "bet_slip", "file": "binlog.000001", "pos": 4, "row": 0}


def env(after=IMAGE, op="c", source=SOURCE, before=None):
    return {"before": before, "after": after, "source": source, "op": op, "ts_ms": 1704067200200}


def _changes(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), S.CHANGE)


def test_decode_edge_envelopes(spark):
    values = [
        json.dumps(env()),
        json.dumps(env(op="u", before=IMAGE)),
        json.dumps(env(after=None, op="d", before=IMAGE)),
        json.dumps(env(after={**IMAGE, "channel": "mobile"})),
        json.dumps(env(after={k: v for k, v in IMAGE.items() if k != "odds"})),
        json.dumps(env(after={**IMAGE, "init_wager_amount": "99999999999999999.99"})),
        json.dumps({"schema": {"type": "struct"}, "payload": env()}),
        json.dumps(env(source={**SOURCE, "table": "player_wallet"})),
        '{"before":null,"after":{"id":1,"cre',
        json.dumps(env(after={**IMAGE, "return_amount": "AJA="})),
        None,
        json.dumps(env(source={**SOURCE, "db": "wager_core_replica"})),
    ]
    out = {r.seq: r for r in cdc.decode(_changes(spark, values)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5, 6, 7, 9, 10]
    first = out[1]
    assert first.created_date == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert first.odds == D("1.44") and first.player_id == 2 and first.corrupt_record is None
    assert out[2].op == "u" and out[2].return_amount == D("20.00")
    assert out[3].op == "d" and out[3].id is None and out[3].player_id is None
    assert out[4].id == 0
    assert out[5].odds is None and out[5].payoff_amount == D("5.00")
    assert out[6].init_wager_amount == D("99999999999999999.99")
    assert (out[7].op, out[7].id, out[7].return_amount) == ("c", 0, D("20.00"))
    for bad in (9, 10):
        assert out[bad].corrupt_record == values[bad - 1]
        assert out[bad].op is None and out[bad].id is None


def test_quarantine_reasons_and_law(spark):
    values = [
        json.dumps(env()),
        "{bad",
        json.dumps(env(after={**IMAGE, "odds": "AfQ="})),
        json.dumps(env(after={**IMAGE, "odds": "AfQ="}, source={**SOURCE, "table": "x"})),
        "[1, 2]",
        None,
        # Text after the first object, however it is closed.
        *[json.dumps(env()) + rest for rest in ("] [{}", "]", ",{}", " x", ",", "]}")],
        json.dumps(env()) + " \n",
    ]
    changes = _changes(spark, values)
    q = {r.seq: r.reason for r in cdc.quarantine(changes).collect()}
    assert q == {2: "unparseable", 3: "bad_amount", 5: "unparseable"} | dict.fromkeys(range(7, 13), "unparseable")
    decoded = cdc.decode(changes)
    clean = {r.seq for r in decoded.where(F.col("corrupt_record").isNull()).collect()}
    # Every captured non-null value is decoded or quarantined, never both.
    assert clean == {1, 13} and not clean & set(q)


def test_repeats_give_one_row(spark):
    text = json.dumps(env())
    changes = spark.createDataFrame([(7, text), (7, text), (8, None)], S.CHANGE)
    assert cdc.decode(changes).count() == 1
    assert cdc.filter_tables(changes).count() == 2


def test_wrapping_does_not_change_the_row(spark):
    bare = json.dumps(env())
    wrapped = json.dumps({"schema": {"fields": []}, "payload": env()})
    out = cdc.decode(_changes(spark, [bare, wrapped])).drop("seq").collect()
    assert out[0] == out[1]


def test_snapshot_envelope_round_trip(spark, odd):
    from tidegate.sources.tables import slips

    table = slips(spark, odd)
    text = cdc.snapshot_envelopes(table)
    one = json.loads(text.first().value)
    assert one["op"] == "r" and one["before"] is None and set(one["after"]) == set(S.SLIP_COLUMNS)
    back = cdc.decode(text.select(F.col("id").alias("seq"), "value")).select(*S.SLIP_COLUMNS)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, table.collect()))


def test_feed_hands_over_without_gap(spark, odd):
    from tidegate.sources.tables import changes, slips

    feed = cdc.feed(slips(spark, odd), changes(spark, odd)).select("feed_order", "seq", "op", "id")
    rows = sorted(feed.collect(), key=lambda r: r.feed_order)
    assert [r.feed_order for r in rows] == list(range(1, len(rows) + 1))
    snap = [r for r in rows if r.seq is None]
    log = [r for r in rows if r.seq is not None]
    assert rows[: len(snap)] == snap and all(r.op == "r" for r in snap)
    assert [r.seq for r in log] == sorted({r.seq for r in log})


def test_failfast_decode_stops_on_bad_text(spark):
    import pytest

    changes = _changes(spark, [json.dumps(env()), "{bad"])
    assert cdc.decode(changes).count() == 2
    with pytest.raises(Exception, match="undecodable change at seq 2"):
        cdc.decode(changes, mode="failfast").collect()


def test_odd_envelopes_are_told_apart(spark):
    """Texts made up for the test: one per way an envelope can be wrong."""
    own = '"source":{"db":"wager_core","table":"bet_slip"},"op":"c"'
    other = '"source":{"db":"wager_core","table":"player_wallet"},"op":"c"'
    texts = {
        1: '{"after":{"id":1,"odds":"1.50"},%s}' % own,
        2: '{"after":{"id":1,"odds":"1.50"},%s} trailing' % own,
        3: '{"after":{"id":1},%s}{"after":{"id":2},%s}' % (own, own),
        4: "",
        5: "  ",
        6: '{"after":{"id":1,"odds":12.5},%s}' % own,
        7: '{"after":{"id":1,"odds":"1.44\\n"},%s}' % own,
        8: '{"after":{"id":"w-1","created_date":"today"},%s}' % other,
        9: '{"after":{"id":9},"source":{"db":null,"table":"wager_core.bet_slip"},"op":"c"}',
        10: '{"after":{"id":10,"created_date":"today"},%s}' % own,
        11: None,
    }
    log = spark.createDataFrame(list(texts.items()), "seq long, value string")
    reasons = {r.seq: r.reason for r in cdc.quarantine(log).collect()}
    assert reasons == {i: "unparseable" for i in (2, 3, 4, 5)} | {6: "bad_amount", 7: "bad_amount"}
    assert {r.seq for r in cdc.decode(log).collect()} == {1, 2, 3, 4, 5, 6, 7, 10}
    assert {r.seq for r in cdc.filter_tables(log).collect()} == {1, 6, 7, 10}


def test_field_drift_tells_names_apart_exactly(spark):
    extra = {**IMAGE, "Odds": "1.00", "channel": None}
    short = {k: v for k, v in IMAGE.items() if k != "odds"} | {"odds_": None}
    values = [
        json.dumps(env()), json.dumps(env(after={**IMAGE, "odds": None})), json.dumps(env(after=extra)),
        json.dumps({"payload": env(after={**short, "init_wager_amount": 5})}), json.dumps(env(after=None, op="d", before=extra)),
        json.dumps(env(after=extra, source={**SOURCE, "table": "x"})), "{bad", None, json.dumps(env(after="text")),
    ]
    twice = _changes(spark, values).unionAll(_changes(spark, values))
    got = sorted(tuple(r) for r in cdc.field_drift(twice).collect())
    assert got == [
        ("Odds", "unknown", 1, 3, 3), ("channel", "unknown", 1, 3, 3),
        ("odds", "missing", 1, 4, 4), ("odds_", "unknown", 1, 4, 4),
    ]
