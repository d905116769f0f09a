"""Return-to-player arithmetic as Spark expressions.

The ratio is total return / total stake, rounded once, half-up, to six places.
Both totals are cast to ``decimal(38,2)`` before dividing: Spark then divides
exactly and rounds straight to scale 6, typed ``decimal(38,6)``. Dividing the
raw sums and calling ``round(…, 6)`` would round twice and flip alerts at the
threshold (40000.03 / 20000.01 would read 2.000001 instead of 2.000000).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidegate.schemas import RATIO, TOTAL

# A ratio strictly above this blocks the player.
BLOCK_THRESHOLD = 2


def ratio(total_return: Column, total_wager: Column) -> Column:
    """Exact ratio rounded half-up to 6 places; null when either is null or the
    stake is zero."""
    return F.try_divide(total_return.cast(TOTAL), total_wager.cast(TOTAL)).cast(RATIO)


def blocked(rtp: Column, threshold: int | float = BLOCK_THRESHOLD) -> Column:
    """True when the rounded ratio is strictly above the threshold."""
    return rtp > F.lit(threshold)


def message(is_blocked: Column, rtp: Column, player_id: Column) -> Column:
    """``BlockedUser By Id=<player>`` when blocked (``null`` without one), else ``RTP=`` and six decimals."""
    player = F.coalesce(player_id.cast("string"), F.lit("null"))
    return (
        F.when(is_blocked, F.concat(F.lit("BlockedUser By Id="), player))
        .when(is_blocked.isNotNull(), F.concat(F.lit("RTP="), rtp.cast("string")))
    )
