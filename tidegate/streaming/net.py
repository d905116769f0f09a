"""Return-to-player over the slips as they stand, kept up to date while their changes arrive.

Each slip counts once: a change takes the slip's earlier amounts back from the totals of its
old key and adds the new ones to those of its new key. A monitor keeps, as tables under its
folder:

``landed/batch=n``
    the changes of each batch, each log position once;
``table``
    the last row of every slip that a batch changed, with deletes;
``out/rows/batch=n``, ``out/alarms/batch=n``
    the totals, ratio and message of each key a change touched, and the messages alone.

A batch looks up the slips that it changes and runs bucketed scans, so neither a hot player nor
a hot slip is one task. If a change arrives behind later ones, everything from its position on is
rated again, starting from the table as it stood there: the cost follows how far changes arrive
out of order. ``spans`` keeps from which position each batch holds the rows to read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegate.functions.ratio import BLOCK_THRESHOLD
from tidegate.operators import ratio as ops
from tidegate.operators.scan import Running, order_bucket, running
from tidegate.schemas import SLIP, TOTAL
from tidegate.streaming.ledger import START, Ledger
from tidegate.streaming.monitor import AGAIN, AMOUNTS, land, position_marks, same_key

IMAGE = [*ops.KEYS, *AMOUNTS]
_IMAGE_DDL = ", ".join(f"{c} {SLIP[c].dataType.simpleString()}" for c in IMAGE)
_TABLE = f"id long, seq long, held boolean, {_IMAGE_DDL}"
_EVENT = f"{_TABLE}, value string, reason string"
_SPANS = "batch long, low long"
_FIRST = "_first"
#: Which of the keys that a change touches a row is for, from 0.
NTH = "nth"
#: False in the only row of a change that sets and removes nothing; it keeps its place in the feed.
TOUCHED = "touched"


def slip_events(log: DataFrame) -> DataFrame:
    """Decoded changes as the slip they set or remove, and its row from then on.

    ``id`` is null where a change does neither."""
    target = F.when(F.col("op") == "d", F.col("before_id")).when(F.col("op").isin("c", "u"), F.col("id"))
    held = target.isNotNull() & (F.col("op") != "d")
    return log.select("seq", target.alias("id"), F.coalesce(held, F.lit(False)).alias("held"), *IMAGE, "value", "reason")


def last_rows(rows: DataFrame) -> DataFrame:
    """The row of each slip with the highest position; the first table has none and comes first."""
    last = F.max_by(F.struct("seq", "held", *IMAGE), F.struct("seq")).alias("last")
    return rows.groupBy("id").agg(last).select("id", "last.*")


def _adds(image: Column) -> list[Column]:
    """What a slip's row adds to its key: stake, return and one slip, if it has both amounts."""
    stake, paid = (image[c] for c in AMOUNTS)
    counted = image["held"] & stake.isNotNull() & paid.isNotNull()
    return [F.when(counted, c).otherwise(0).cast(TOTAL) for c in (stake, paid, F.lit(1))]


def key_steps(table: DataFrame, events: DataFrame, bucket: Column) -> DataFrame:
    """One row per event and key it touches, with what it adds to the key's totals.

    ``table`` holds the slips before the first event; ``bucket`` cuts ``seq`` into ranges.
    """
    image = F.struct("held", *IMAGE)
    before = table.drop("seq").join(events.select("id"), "id", "left_semi").withColumn(_FIRST, F.lit(0))
    both = events.withColumn(_FIRST, F.lit(1)).unionByName(before, allowMissingColumns=True)
    along = F.struct(_FIRST, F.coalesce(bucket, F.lit(0)).alias("range"))
    known = running(both, ["id"], [_FIRST, "seq"], along, [Running("was", "last", image)], "rows_before")
    known = known.where(F.col(_FIRST) == 1).withColumn("now", image)

    was, now = F.col("was"), F.col("now")
    names = ["stake", "paid", "slips"]

    def part(key: Column, amounts: list[Column]) -> Column:
        return F.struct(*[key[k].alias(k) for k in ops.KEYS], *[a.cast(TOTAL).alias(n) for a, n in zip(amounts, names)])

    old, new = _adds(was), _adds(now)
    back, put = part(was, [-a for a in old]), part(now, new)
    there = F.coalesce(was["held"], F.lit(False))
    same = was["player_id"].eqNullSafe(now["player_id"]) & was["game_code"].eqNullSafe(now["game_code"])
    parts = (
        F.when(there & now["held"] & same, F.array(part(now, [b - a for a, b in zip(old, new)])))
        .when(there & now["held"], F.array(back, put))
        .when(there, F.array(back))
        .when(now["held"], F.array(put))
    )
    return known.select("seq", "id", AGAIN, F.posexplode_outer(parts).alias(NTH, "part")).select(
        "seq", "id", AGAIN, F.coalesce(NTH, F.lit(0)).alias(NTH), F.col("part").isNotNull().alias(TOUCHED), "part.*"
    )


def key_totals(table: DataFrame) -> DataFrame:
    """Stake, return and number of the slips with both amounts, per key."""
    stake, paid, slips = _adds(F.struct("held", *IMAGE))
    return table.where("held").groupBy(*ops.KEYS).agg(
        F.sum(stake).cast(TOTAL).alias("stake"), F.sum(paid).cast(TOTAL).alias("paid"), F.sum(slips).cast(TOTAL).alias("slips")
    )


class NetMonitor:
    """One running monitor under ``root``; a key is blocked when its ratio exceeds ``threshold``."""

    def __init__(self, spark: SparkSession, root: str, threshold: int | float = BLOCK_THRESHOLD):
        self.spark, self.root, self.threshold = spark, root, threshold
        self.landed = f"{root}/landed"
        self.marks = position_marks(spark, root)
        self.table = Ledger(spark, f"{root}/table", _TABLE, last_rows)
        self.spans = Ledger(spark, f"{root}/spans", _SPANS)

    def start_from(self, snapshot: DataFrame) -> None:
        """Rate the slips of the first table, in id order."""
        first = snapshot.select("id", F.lit(None).cast("long").alias("seq"), F.lit(True).alias("held"), *IMAGE)
        self.table.add(START, first)
        stake, paid, slips = _adds(F.struct("held", *IMAGE))
        steps = first.select(
            "id", "seq", *ops.KEYS, stake.alias("stake"), paid.alias("paid"), slips.alias("slips"),
            F.lit(0).alias(NTH), F.lit(True).alias(TOUCHED), F.lit(False).alias(AGAIN),
        )
        self._write(steps, None, "id", START)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Land and rate one batch of decoded changes; the function for ``foreachBatch``."""
        near = land(slip_events(batch), batch_id, "seq", self.landed, self.marks)
        new = self._changes(batch_id, batch_id + 1)
        new.where("reason is not null").select("seq", "value", "reason").write.mode("overwrite").parquet(
            f"{self.root}/out/quarantine/batch={batch_id}"
        )
        new = new.where("reason is null")
        low = new.agg(F.min("seq")).first()[0]
        if low is None:
            return
        since = min((b for b, top in near if top >= low), default=batch_id)
        table, events = self.table.before(since), new.withColumn(AGAIN, F.lit(False))
        if since < batch_id:
            earlier = self._changes(since, batch_id).where("reason is null")
            known = earlier.where((F.col("seq") < low) & F.col("id").isNotNull())
            table = last_rows(table.unionByName(known.select(*table.columns)))
            events = events.unionByName(earlier.where(F.col("seq") > low).withColumn(AGAIN, F.lit(True)))
        # Written once, as the scan below reads its rows twice.
        path = f"{self.root}/steps/batch={batch_id}"
        key_steps(table, events.drop("value", "reason"), order_bucket(events, "seq")).write.mode("overwrite").parquet(path)
        self._write(self.spark.read.parquet(path), table, "seq", batch_id)
        self.table.add(batch_id, last_rows(new.where("id is not null").select(*table.columns)))
        self.spans.add(batch_id, self.spark.createDataFrame([(batch_id, low)], _SPANS))

    def _changes(self, first: int, end: int) -> DataFrame:
        return self.spark.read.schema(_EVENT).parquet(*[f"{self.landed}/batch={b}" for b in range(first, end)])

    def _write(self, steps: DataFrame, table: DataFrame | None, position: str, batch_id: int) -> None:
        rows = steps.withColumn(_FIRST, F.lit(1))
        if table is not None:
            # Each key's totals before its first step lead its rows.
            touched = steps.where(TOUCHED).select(*ops.KEYS).distinct()
            start = key_totals(table).alias("s").join(touched.alias("t"), same_key("s", "t"), "left_semi")
            rows = rows.unionByName(start.withColumn(_FIRST, F.lit(0)), allowMissingColumns=True)
        along = F.struct(_FIRST, F.coalesce(order_bucket(steps, position), F.lit(0)).alias("range"))
        sums = {"total_wager": "stake", "total_return": "paid", "counted": "slips"}
        totals = running(
            rows, ops.KEYS, [_FIRST, position], along, [Running(name, "sum", F.col(c)) for name, c in sums.items()]
        ).where(F.col(_FIRST) == 1).withColumn("valid", F.col("counted") > 0)
        for name in ("total_wager", "total_return"):
            totals = totals.withColumn(name, F.when(F.col("valid"), F.col(name)).cast(TOTAL))
        results = ["total_wager", "total_return", "rtp", "blocked", "message"]
        path = f"{self.root}/out/rows/batch={batch_id}"
        ops.with_alerts(totals, threshold=self.threshold).select(
            "seq", "id", *ops.KEYS, *results, NTH, TOUCHED, AGAIN
        ).write.mode("overwrite").parquet(path)
        self.spark.read.parquet(path).where(F.col(TOUCHED) & F.col("message").isNotNull()).select(
            "seq", "id", *ops.KEYS, "message", AGAIN
        ).write.mode("overwrite").parquet(f"{self.root}/out/alarms/batch={batch_id}")

    def rows(self) -> DataFrame:
        """The rows of all finished batches, without those that a later batch rated again."""
        # One row per batch; a batch's rows hold below the positions that later ones start from.
        later = Window.orderBy("batch").rowsBetween(1, Window.unboundedFollowing)
        ends = self.spans.all().select("batch", "low", F.min("low").over(later).alias("end"))
        rows = self.spark.read.parquet(f"{self.root}/out/rows")
        finished = F.col("low").isNotNull() & (F.col("end").isNull() | (F.col("seq") < F.col("end")))
        held = (F.col("batch") == START) | finished
        return rows.join(ends, "batch", "left").where(held).drop("batch", "low", "end", AGAIN)
