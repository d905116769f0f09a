"""Property tests against a sequential model with Python decimals."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidegate import schemas as S
from tidegate.operators import ratio as ops
from tidegate.operators.scan import int_bucket

SIX = Decimal("0.000001")

cents = st.integers(min_value=0, max_value=10**9).map(lambda c: Decimal(c) / 100)
# Stakes and returns close to a ratio of 2, where rounding decides the alert.
near_two = st.integers(min_value=1, max_value=10**7).flatmap(
    lambda w: st.tuples(
        st.just(Decimal(w) / 100),
        st.integers(min_value=2 * w - 3, max_value=2 * w + 3).map(lambda r: Decimal(max(r, 0)) / 100),
    )
)
slip = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.sampled_from(["HILO", "hilo", None]),
    st.one_of(near_two, st.tuples(cents, cents), st.tuples(st.none(), cents), st.tuples(cents, st.none())),
)


def half_up_six(tr: Decimal, tw: Decimal) -> Decimal:
    """tr / tw rounded half-up to six places, exactly, in integer cents."""
    r, w = int(tr * 100), int(tw * 100)
    micro = (2 * r * 10**6 + w) // (2 * w)
    return (Decimal(micro) / 10**6).quantize(SIX)


def model(rows):
    """(total stake, total return, rtp, message) per row, one row at a time."""
    totals, out = {}, []
    for player, game, (w, r) in rows:
        key = (player, game)
        valid = w is not None and r is not None
        if valid:
            tw, tr = totals.get(key, (Decimal(0), Decimal(0)))
            totals[key] = (tw + w, tr + r)
        tw, tr = totals.get(key, (None, None))
        rtp = msg = None
        if valid and tw != 0:
            rtp = half_up_six(tr, tw)
            msg = f"BlockedUser By Id={player}" if rtp > 2 else f"RTP={rtp}"
        out.append((tw, tr, rtp, msg))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(slip, min_size=1, max_size=40), st.integers(min_value=1, max_value=9))
def test_batch_ratio_matches_sequential_model(spark, rows, width):
    data = [
        (i, None, None, None, None, g, w, None, None, r, None, p)
        for i, (p, g, (w, r)) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, S.SLIP)
    out = {x.id: (x.total_wager, x.total_return, x.rtp, x.message)
           for x in ops.rtp_alerts(df, int_bucket("id", width)).collect()}
    assert [out[i] for i in range(len(rows))] == model(rows)
