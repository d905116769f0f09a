"""Running ratio goldens: strict threshold, single half-up rounding, nulls."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tidegate import schemas as S
from tidegate.operators import ratio as ops
from tidegate.operators.scan import int_bucket

# (id, player, game, stake, return) -> (total stake, total return, rtp, message)
GOLDEN = [
    (1, 2, "HILO", "5.00", "20.00", "5.00", "20.00", "4.000000", "BlockedUser By Id=2"),
    (2, 13, "HILO", "10.00", "15.00", "10.00", "15.00", "1.500000", "RTP=1.500000"),
    (3, 2, "HILO", "15.00", "0.00", "20.00", "20.00", "1.000000", "RTP=1.000000"),
    (4, 2, "DICE", "10.00", "20.00", "10.00", "20.00", "2.000000", "RTP=2.000000"),
    (5, 3, "HILO", "20000.01", "40000.03", "20000.01", "40000.03", "2.000000", "RTP=2.000000"),
    (6, 4, "HILO", "20000.00", "40000.01", "20000.00", "40000.01", "2.000001", "BlockedUser By Id=4"),
    (7, 5, "HILO", "128.00", "1.00", "128.00", "1.00", "0.007813", "RTP=0.007813"),
    (8, 6, None, "10.00", "0.00", "10.00", "0.00", "0.000000", "RTP=0.000000"),
    (9, 7, "HILO", "0.00", "5.00", "0.00", "5.00", None, None),
    (10, 7, "HILO", "10.00", "5.00", "10.00", "10.00", "1.000000", "RTP=1.000000"),
    (11, 13, "HILO", "10.00", None, "10.00", "15.00", None, None),
    (12, 13, "HILO", "10.00", "5.00", "20.00", "20.00", "1.000000", "RTP=1.000000"),
    # A null game code is not the text 'null'; codes compare exactly.
    (13, 6, "null", "10.00", "30.00", "10.00", "30.00", "3.000000", "BlockedUser By Id=6"),
    (14, 6, None, "10.00", "10.00", "20.00", "10.00", "0.500000", "RTP=0.500000"),
    (15, 8, "DICE ", None, "1.00", None, None, None, None),
]


def _dec(x):
    return None if x is None else D(x)


def _slips(spark):
    rows = [
        (i, None, None, None, None, g, _dec(w), None, None, _dec(r), None, p)
        for i, p, g, w, r, *_ in GOLDEN
    ]
    return spark.createDataFrame(rows, S.SLIP)


@pytest.mark.parametrize("width", [1, 2, 5, 1000])
def test_ratio_goldens(spark, width):
    out = ops.rtp_alerts(_slips(spark), int_bucket("id", width))
    got = {r.id: (r.total_wager, r.total_return, r.rtp, r.message) for r in out.collect()}
    for i, _p, _g, _w, _r, tw, tr, rtp, msg in GOLDEN:
        assert got[i] == (_dec(tw), _dec(tr), _dec(rtp), msg), i


def test_ratio_type_is_exact_decimal(spark):
    out = ops.rtp_alerts(_slips(spark))
    types = dict(out.dtypes)
    assert types["rtp"] == "decimal(38,6)"
    assert types["total_wager"] == "decimal(38,2)"


def test_lenient_reports_zero_for_unsettled(spark):
    out = ops.with_lenient_alerts(ops.running_totals(_slips(spark)))
    got = {r.id: (r.rtp, r.blocked, r.message) for r in out.collect()}
    assert got[11] == (D("0.000000"), False, "RTP=0")
    assert got[9] == (None, None, None)


def test_transitions_alternate(spark):
    alerts = ops.rtp_alerts(_slips(spark), int_bucket("id", 3))
    out = ops.alert_transitions(alerts, int_bucket("id", 3)).collect()
    assert sorted(r.id for r in out) == [1, 3, 6, 13]


def test_blocked_keys(spark):
    out = ops.blocked_keys(ops.rtp_alerts(_slips(spark))).collect()
    got = {(r.player_id, r.game_code): (r.first_blocked_id, r.blocked_rows, r.slips) for r in out}
    assert got == {(2, "HILO"): (1, 1, 2), (4, "HILO"): (6, 1, 1), (6, "null"): (13, 1, 1)}


def test_fail_mode_stops_on_unsettled_slip(spark):
    import pytest as _pytest

    with _pytest.raises(Exception, match="no ratio for slip 9"):
        ops.rtp_alerts(_slips(spark), on_invalid="fail").collect()


def test_threshold_is_a_parameter(spark):
    out = ops.rtp_alerts(_slips(spark), threshold=1).collect()
    got = {r.id: r.blocked for r in out}
    assert got[2] is True and got[3] is False


def test_zero_mode_matches_lenient(spark):
    a = ops.rtp_alerts(_slips(spark), on_invalid="zero").collect()
    b = ops.with_lenient_alerts(ops.running_totals(_slips(spark))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
