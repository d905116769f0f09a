"""Every version each slip has had, and changes that do not fit the slip they change.

A slip's events are its snapshot row and then its changes in log order. Both jobs look at
neighbouring events of a slip: a version holds until the next event, and a change is
compared with the row as the event before left it. They do so with bucketed scans, so a
slip with very many changes is spread over tasks.

The stored history is cut into ranges of ids. Later changes make only the ranges that
they touch be written anew, from the events kept there (deletes too), so a change that
arrives late splits the version it belongs in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate import schemas as S
from tidegate.operators.scan import Running, order_bucket, running
from tidegate.session import list_folders
from tidegate.sources import cdc
from tidegate.streaming.sources import path_exists

PHASE = "phase"  # 0 snapshot, 1 log
IMAGE = S.SLIP_COLUMNS[1:]
EVENT = ["id", "op", PHASE, "from_seq", "ts_ms", *IMAGE]
VERSION_COLUMNS = ["id", "version", "op", "from_seq", "until_seq", "ts_ms", *IMAGE]
#: Ids whose versions are stored, and written anew, together.
RANGE_IDS = 1_000_000


def first_events(snapshot: DataFrame) -> DataFrame:
    """Each row of the table as the slip's first event."""
    nothing = F.lit(None).cast("long")
    return snapshot.select(
        "id", F.lit("r").alias("op"), F.lit(0).alias(PHASE), nothing.alias("from_seq"), nothing.alias("ts_ms"), *IMAGE
    )


def change_events(log: DataFrame) -> DataFrame:
    """Creates, updates and deletes of ``cdc.log_rows`` under the id that they change."""
    target = F.when(F.col("op") == "d", F.col("before_id")).when(F.col("op").isin("c", "u"), F.col("id"))
    events = log.select(target.alias("id"), "op", F.lit(1).alias(PHASE), F.col("seq").alias("from_seq"), "ts_ms", *IMAGE)
    return events.where("id is not null")


def versions(events: DataFrame, bucket: Column) -> DataFrame:
    """Events with ``version`` (deletes have none of their own) and ``until_seq``.

    ``bucket`` cuts ``from_seq`` into ranges of a bounded number of rows.
    """
    along = F.struct(PHASE, F.coalesce(bucket, F.lit(0)).alias("range"))
    counted = running(
        events, ["id"], [PHASE, "from_seq"], along,
        [Running("version", "sum", F.when(F.col("op") == "d", 0).otherwise(1).cast("long"))],
    )
    # The same scan from the end gives the next change.
    back = counted.withColumn("_phase", -F.col(PHASE)).withColumn("_seq", -F.col("from_seq"))
    backwards = F.struct("_phase", F.coalesce(-bucket, F.lit(0)).alias("range"))
    found = running(
        back, ["id"], ["_phase", "_seq"], backwards, [Running("until_seq", "max", F.col("_seq"))], "rows_before"
    )
    return found.withColumn("until_seq", -F.col("until_seq")).drop("_phase", "_seq")


def seq_bucket(log: DataFrame, column: str = "seq") -> Column:
    return order_bucket(log, column, on="from_seq")


def slip_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each slip: what it was from ``from_seq`` until ``until_seq``."""
    events = first_events(snapshot).unionByName(change_events(cdc.log_rows(changes)))
    return versions(events, seq_bucket(changes)).where("op <> 'd'").select(*VERSION_COLUMNS)


# --- Stored history ------------------------------------------------------------

MERGE = "merge="
RANGE = "range"
STORED = (
    "id long, version long, op string, phase int, from_seq long, until_seq long, ts_ms long, "
    + ", ".join(f"{c} {S.SLIP[c].dataType.simpleString()}" for c in IMAGE)
)


def _ranges(spark: SparkSession, root: str) -> tuple[dict[str, str], int]:
    """The newest folder of each id range, and the number of merges so far."""
    newest: dict[str, str] = {}
    merges = [m for m in list_folders(spark, root) if m.startswith(MERGE)]
    for merge in merges:
        # What a stopped merge left does not count.
        if path_exists(spark, f"{root}/{merge}/_SUCCESS"):
            newest |= {name: f"{root}/{merge}/{name}" for name in list_folders(spark, f"{root}/{merge}")}
    return newest, len(merges)


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(STORED).parquet(*paths) if paths else spark.createDataFrame([], STORED)


def extend_history(spark: SparkSession, root: str, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring the history stored under ``root`` up to date with ``changes``; return its versions.

    The first call starts from ``snapshot``. Later calls look only at id ranges that the given
    changes touch, and write those anew that have changes not seen before; without any,
    nothing is written.
    """
    newest, merges = _ranges(spark, root)
    events = change_events(cdc.log_rows(changes)).withColumn(RANGE, F.floor(F.col("id") / RANGE_IDS))
    if newest:
        touched = [f"{RANGE}={r[0]}" for r in events.select(RANGE).distinct().collect()]
        known = _read(spark, [newest[name] for name in touched if name in newest])
        seen = known.select("id", "from_seq").where("from_seq is not null")
        fresh = events.join(seen, ["id", "from_seq"], "left_anti")
        moved = {f"{RANGE}={r[0]}" for r in fresh.select(RANGE).distinct().collect()}
        if not moved:
            return read_history(spark, root)
        stored = _read(spark, [newest[name] for name in touched if name in newest and name in moved])
        events = stored.select(*EVENT).unionByName(fresh.select(*EVENT))
    else:
        events = first_events(snapshot).unionByName(events.select(*EVENT))
    told = versions(events, seq_bucket(events, "from_seq")).withColumn(RANGE, F.floor(F.col("id") / RANGE_IDS))
    told.write.mode("overwrite").partitionBy(RANGE).parquet(f"{root}/{MERGE}{merges:012d}")
    return read_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions stored under ``root``."""
    newest, _ = _ranges(spark, root)
    return _read(spark, list(newest.values())).where("op <> 'd'").select(*VERSION_COLUMNS)


def as_of(history: DataFrame, seq: int) -> DataFrame:
    """The table as it stood after log position ``seq``."""
    held = (F.coalesce("from_seq", F.lit(seq)) <= seq) & (F.col("until_seq").isNull() | (F.col("until_seq") > seq))
    return history.where(held).select(*S.SLIP_COLUMNS)


def exposure_peaks(told: DataFrame) -> DataFrame:
    """Per game, the most that open slips could have paid at any log position, and when.

    ``told`` are ``versions``, deletes too. A version counts with its ``payoff_amount`` while it
    holds, if it has no ``return_amount``. What ends and begins at one position is summed first,
    so a change acts at once.
    """
    start = F.lit(-(1 << 62)).cast("long")
    held = told.where("op <> 'd'")
    is_open = F.col("return_amount").isNull()
    amount = F.when(is_open, F.coalesce("payoff_amount", F.lit(0))).otherwise(0).cast(S.TOTAL)
    begins = held.select(
        "game_code", F.coalesce("from_seq", start).alias("at"), amount.alias("amount"), is_open.cast("long").alias("slips")
    )
    ends = held.where(F.col("until_seq").isNotNull() & is_open).select(
        "game_code", F.col("until_seq").alias("at"), (-amount).cast(S.TOTAL).alias("amount"), F.lit(-1).cast("long").alias("slips")
    )
    # Every game is also looked at before the first change.
    games = held.select("game_code").distinct().select(
        "game_code", start.alias("at"), F.lit(0).cast(S.TOTAL).alias("amount"), F.lit(0).cast("long").alias("slips")
    )
    steps = begins.unionByName(ends).unionByName(games).groupBy("game_code", "at").agg(
        F.sum("amount").cast(S.TOTAL).alias("amount"), F.sum("slips").alias("slips")
    )
    totals = running(
        steps, ["game_code"], ["at"], order_bucket(told, "from_seq", on="at"),
        [Running("exposure", "sum", F.col("amount")), Running("open_slips", "sum", F.col("slips"))],
    )
    peaks = totals.groupBy("game_code").agg(
        F.max_by(F.struct("at", "exposure", "open_slips"), F.struct("exposure", -F.col("at"))).alias("peak"),
        F.sum("amount").cast(S.TOTAL).alias("last_exposure"),
    )
    times = told.where("from_seq is not null").select(F.col("from_seq").alias("peak_seq"), F.col("ts_ms").alias("peak_ts_ms"))
    return peaks.select(
        "game_code", F.col("peak.exposure").cast(S.TOTAL).alias("peak_exposure"),
        F.when(F.col("peak.at") != start, F.col("peak.at")).alias("peak_seq"), "peak.open_slips", "last_exposure",
    ).join(times, "peak_seq", "left").select(
        "game_code", "peak_exposure", "peak_seq", "peak_ts_ms", "open_slips", "last_exposure"
    )


# --- Changes that do not fit -----------------------------------------------------


def audit_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that do not fit the slip as it stood before them.

    ``problem`` is ``exists`` for a create of a slip that is there, ``missing`` for a change or
    delete of one that is not, and ``differs`` where the before-image is not the slip's row;
    ``differing`` then lists the columns. Nulls equal each other, and an amount that is not
    decimal text differs from any row.
    """
    parsed = cdc.parse(changes, envelope=S.FULL_ENVELOPE).where(cdc.is_captured() & ~F.col(cdc.BAD_AMOUNT))
    before = F.col(f"{cdc.ENV}.before")
    amounts = {c: cdc.amount_text(before[c]) for c in S.AMOUNT_COLUMNS}
    told = F.struct(*[amounts.get(c, before[c]).alias(c) for c in S.SLIP_COLUMNS])
    unreadable = F.array_compact(F.array(*[F.when(~cdc.amount_ok(t), F.lit(c)) for c, t in amounts.items()]))
    log = parsed.select(
        "seq", F.col(f"{cdc.ENV}.op").alias("op"), F.col(f"{cdc.ENV}.ts_ms").alias("ts_ms"),
        *cdc.typed_image(F.col(f"{cdc.ENV}.after")), before["id"].alias("before_id"),
        told.alias("told"), unreadable.alias("unreadable"),
    ).dropDuplicates(["seq"])
    log = log.withColumn("told", F.struct(*cdc.typed_image(F.col("told"))))
    target = F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("id"))
    log = log.where(F.col("op").isin("c", "u", "d") & target.isNotNull()).select(
        target.alias("id"), "op", F.lit(1).alias(PHASE), F.col("seq").alias("from_seq"), *IMAGE, "told", "unreadable"
    )
    events = log.unionByName(first_events(snapshot).drop("ts_ms"), allowMissingColumns=True)
    along = F.struct(PHASE, F.coalesce(seq_bucket(changes), F.lit(0)).alias("range"))
    left = F.struct((F.col("op") != "d").alias("there"), "id", *IMAGE)
    known = running(events, ["id"], [PHASE, "from_seq"], along, [Running("was", "last", left)], "rows_before")
    was, there = F.col("was"), F.coalesce(F.col("was.there"), F.lit(False))
    differs = [
        F.when(~F.col("told")[c].eqNullSafe(was[c]) | F.array_contains("unreadable", c), F.lit(c))
        for c in sorted(S.SLIP_COLUMNS)
    ]
    differing = F.when(there & (F.col("op") != "c"), F.concat_ws(",", *differs))
    problem = (
        F.when((F.col("op") == "c") & there, "exists")
        .when((F.col("op") != "c") & ~there, "missing")
        .when(differing != "", "differs")
    )
    return known.where(F.col(PHASE) == 1).select(
        F.col("from_seq").alias("seq"), "op", "id", problem.alias("problem"),
        F.when(differing != "", differing).alias("differing"),
    ).where("problem is not null")
