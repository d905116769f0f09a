"""Running return-to-player per player and game, with block alerts.

Semantics, for every input row in order within its key:

* the key is (player_id, game_code); a null game code is its own group and codes
  compare exactly (case, spaces, Unicode);
* a row is valid when stake and return are both non-null; only valid rows move
  the totals, which include the current row and never reset;
* ``rtp`` is total return / total stake, rounded half-up to 6 places; it is null
  for an invalid row or a zero total stake;
* ``blocked`` is ``rtp > 2``; a block is not remembered, so the next row may be
  normal again;
* every row of a change feed counts its after-image: an updated slip adds its
  whole new image on top of the old one, and a delete counts nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.functions import ratio as R
from tidegate.operators.scan import Running, order_bucket, running
from tidegate.schemas import RATIO, TOTAL

KEYS = ["player_id", "game_code"]


def running_totals(
    df: DataFrame,
    keys: list[str] = KEYS,
    order: list[str] = ("id",),
    bucket: Column | None = None,
    stake: str = "init_wager_amount",
    ret: str = "return_amount",
) -> DataFrame:
    """Add ``valid``, ``total_wager`` and ``total_return`` per key along ``order``.

    Totals are exact ``decimal(38,2)`` sums over the key's valid rows up to and
    including this one; both are null until the key's first valid row.
    """
    order = list(order)
    if bucket is None:
        bucket = order_bucket(df, order[0])
    valid = F.col(stake).isNotNull() & F.col(ret).isNotNull()
    rows = df.withColumn("valid", valid)
    out = running(
        rows,
        list(keys),
        order,
        bucket,
        [
            Running("total_wager", "sum", F.when(valid, F.col(stake)).cast(TOTAL)),
            Running("total_return", "sum", F.when(valid, F.col(ret)).cast(TOTAL)),
        ],
    )
    return out.withColumn("total_wager", F.col("total_wager").cast(TOTAL)).withColumn(
        "total_return", F.col("total_return").cast(TOTAL)
    )


def with_alerts(
    df: DataFrame,
    player: str = "player_id",
    threshold: int = R.BLOCK_THRESHOLD,
    on_invalid: str = "skip",
) -> DataFrame:
    """Add ``rtp``, ``blocked`` and ``message`` to rows carrying running totals.

    ``on_invalid`` decides rows with a null stake or return, and rows whose total
    stake is zero: ``skip`` gives them null ``rtp``, ``blocked`` and ``message``;
    ``fail`` stops the job with an error naming the first such row it meets;
    ``zero`` reports an unsettled row as ``RTP=0``, not blocked (a zero total
    stake still gives nulls).
    """
    if on_invalid == "zero":
        return with_lenient_alerts(df, player, threshold)
    if on_invalid not in ("skip", "fail"):
        raise ValueError(f"on_invalid must be skip, fail or zero, not {on_invalid!r}")
    rtp = F.when(F.col("valid"), R.ratio(F.col("total_return"), F.col("total_wager")))
    if on_invalid == "fail":
        rtp = F.when(
            ~F.col("valid") | F.col("total_wager").isNull() | (F.col("total_wager") == 0),
            F.raise_error(
                F.concat(
                    F.lit("no ratio for slip "), F.coalesce(F.col("id").cast("string"), F.lit("?")),
                    F.lit(": null stake or return, or zero total stake"),
                )
            ),
        ).otherwise(rtp)
    return (
        df.withColumn("rtp", rtp.cast(RATIO))
        .withColumn("blocked", R.blocked(F.col("rtp"), threshold))
        .withColumn("message", R.message(F.col("blocked"), F.col("rtp"), F.col(player)))
    )


def with_lenient_alerts(
    df: DataFrame, player: str = "player_id", threshold: int = R.BLOCK_THRESHOLD
) -> DataFrame:
    """As ``with_alerts``, but an unsettled or stake-less row reports a zero ratio,
    not blocked, with the message ``RTP=0``."""
    out = with_alerts(df, player, threshold)
    invalid = ~F.col("valid")
    return (
        out.withColumn("rtp", F.when(invalid, F.lit(0).cast(RATIO)).otherwise(F.col("rtp")))
        .withColumn("blocked", F.when(invalid, F.lit(False)).otherwise(F.col("blocked")))
        .withColumn("message", F.when(invalid, F.lit("RTP=0")).otherwise(F.col("message")))
    )


def rtp_alerts(
    slips: DataFrame,
    bucket: Column | None = None,
    keys: list[str] = KEYS,
    threshold: int = R.BLOCK_THRESHOLD,
    on_invalid: str = "skip",
) -> DataFrame:
    """Per slip in id order: running totals, ratio, block flag and message."""
    totals = running_totals(slips, keys, ["id"], bucket)
    return with_alerts(totals, threshold=threshold, on_invalid=on_invalid)


def key_summary(slips: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One row per key: slips, first_id and last_id. Partial aggregation keeps a
    hot key from landing whole in one task."""
    return slips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("slips"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def blocked_keys(alerts: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Keys blocked at least once, with the first blocking id and counts."""
    return (
        alerts.groupBy(*keys)
        .agg(
            F.min(F.when(F.col("blocked"), F.col("id"))).alias("first_blocked_id"),
            F.count(F.when(F.col("blocked"), F.lit(1))).alias("blocked_rows"),
            F.count(F.lit(1)).alias("slips"),
        )
        .where(F.col("blocked_rows") > 0)
    )


def alert_transitions(
    alerts: DataFrame, bucket: Column | None = None, keys: list[str] = KEYS
) -> DataFrame:
    """Rows where a key's alert state changes; each key starts normal.

    Rows with a null ``blocked`` neither change the state nor appear.
    """
    if bucket is None:
        bucket = order_bucket(alerts, "id")
    rated = alerts.where(F.col("blocked").isNotNull())
    prev = running(
        rated,
        list(keys),
        ["id"],
        bucket,
        [Running("_prev_blocked", "last", F.col("blocked"))],
        frame="rows_before",
    )
    return prev.where(
        F.col("blocked") != F.coalesce(F.col("_prev_blocked"), F.lit(False))
    ).drop("_prev_blocked")


def key_totals(df: DataFrame, keys: list[str] = KEYS, count_name: str = "valid_rows",
               stake: str = "init_wager_amount", ret: str = "return_amount") -> DataFrame:
    """Whole-input totals per key over valid rows, with ratio and block flag.

    Keys without a valid row are absent.
    """
    valid = F.col(stake).isNotNull() & F.col(ret).isNotNull()
    totals = (
        df.where(valid)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.sum(stake).cast(TOTAL).alias("total_wager"),
            F.sum(ret).cast(TOTAL).alias("total_return"),
        )
    )
    rtp = R.ratio(F.col("total_return"), F.col("total_wager"))
    return totals.withColumn("rtp", rtp).withColumn("blocked", R.blocked(F.col("rtp")))


def beyond_chance(slips: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """How far a key's winnings exceed what chance allows at the odds taken.

    If a stake s at odds o pays s * o with probability 1 / o, winnings vary by s * s * (o - 1)
    around zero. ``score`` is the net win in standard deviations. Slips without stake, return or
    odds above 1 say nothing and do not count.
    """
    stake, odds = F.col("init_wager_amount"), F.col("odds")
    counted = slips.where(F.col("return_amount").isNotNull() & (stake > 0) & (odds > 1))
    spread = stake.cast("double") * stake.cast("double") * (odds - 1).cast("double")
    return counted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("slips"),
        F.sum(F.col("return_amount").cast(TOTAL) - stake).cast(TOTAL).alias("net_win"),
        F.sqrt(F.sum(spread)).alias("deviation"),
    ).withColumn("score", F.col("net_win").cast("double") / F.col("deviation"))
