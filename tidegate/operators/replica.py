"""A current copy of a table from its snapshot and change log.

Changes are applied in log order: 'c' and 'u' set the row with the after-image's
id, 'd' removes the row with the before-image's id. Applying them in order is the
same as keeping, per id, the latest event: the snapshot row ranks first, then
log events by ``seq``. That is one aggregate by id, so the merge is a single
shuffle with partial aggregation and no ordering across ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate import schemas as S
from tidegate.sources import cdc

GONE = "_gone"


def events(current: DataFrame, log: DataFrame) -> DataFrame:
    """Snapshot rows and log upserts and deletes as (id, rank, gone, image)."""
    image = S.SLIP_COLUMNS[1:]
    snap = current.select(
        "id",
        F.struct(F.lit(0).alias("phase"), F.lit(None).cast("long").alias("seq")).alias("_rank"),
        F.lit(False).alias(GONE),
        *image,
    )
    upserts = log.where(F.col("op").isin("c", "u") & F.col("id").isNotNull()).select(
        "id", F.struct(F.lit(1).alias("phase"), F.col("seq").alias("seq")).alias("_rank"), F.lit(False).alias(GONE), *image
    )
    deletes = log.where((F.col("op") == "d") & F.col("before_id").isNotNull()).select(
        F.col("before_id").alias("id"),
        F.struct(F.lit(1).alias("phase"), F.col("seq").alias("seq")).alias("_rank"),
        F.lit(True).alias(GONE),
        *[F.lit(None).cast(S.SLIP[c].dataType).alias(c) for c in image],
    )
    return snap.unionByName(upserts).unionByName(deletes)


def apply_changes(current: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of ``current`` after applying decoded ``log`` rows (with ``before_id``)."""
    ev = events(current, log)
    image = S.SLIP_COLUMNS[1:]
    latest = ev.groupBy("id").agg(
        F.max_by(F.struct(F.col(GONE), *image), F.col("_rank")).alias("_last")
    )
    return latest.where(~F.col(f"_last.{GONE}")).select(
        "id", *[F.col(f"_last.{c}").alias(c) for c in image]
    ).select(*S.SLIP_COLUMNS)


def merge(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after the whole change log: upserts and deletes applied in order."""
    return apply_changes(snapshot, cdc.log_rows(changes))


VERSION = "v="
TARGET = "_target"
APPLIED = "id long, last_seq long"


def _version_name(n: int) -> str:
    return f"{VERSION}{n:012d}"


def merge_into(spark, root: str, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep a replica under ``root`` current with the change log.

    The replica is stored as numbered versions, each a full copy with the last
    applied log position of every changed id beside it, deleted ids too. A merge
    reads the latest version, applies the decodable changes after the position of
    their own id, and writes the next version, so a change that arrives after later
    ones of other ids still counts. With no new changes it writes nothing: rerunning
    over the same log leaves the replica unchanged, and a stopped merge continues
    from the last whole version. The first merge starts from ``snapshot``.
    """
    from tidegate.session import list_folders
    from tidegate.streaming.sources import path_exists

    # A version counts once both its rows and its position are written whole; what a
    # stopped merge left behind is written anew.
    versions = [
        v
        for v in list_folders(spark, f"{root}/applied")
        if v.startswith(VERSION)
        and all(path_exists(spark, f"{root}/{part}/{v}/_SUCCESS") for part in ("data", "applied"))
    ]
    log = cdc.log_rows(changes).withColumn(TARGET, F.when(F.col("op") == "d", F.col("before_id")).otherwise(F.col("id")))
    log = log.where(F.col("op").isin("c", "u", "d") & F.col(TARGET).isNotNull())
    if versions:
        latest = versions[-1]
        number = int(latest.removeprefix(VERSION))
        base = spark.read.schema(S.SLIP).parquet(f"{root}/data/{latest}")
        applied = spark.read.schema(APPLIED).parquet(f"{root}/applied/{latest}")
        # A position without an id holds for every id that has none of its own.
        floor = applied.where("id is null").agg(F.max("last_seq")).first()[0]
        last = F.coalesce("last_seq", F.lit(floor).cast("long"))
        known = applied.withColumnRenamed("id", "_of")
        log = log.join(known, F.col(TARGET) == F.col("_of"), "left").where(last.isNull() | (F.col("seq") > last))
        if log.isEmpty():
            return base
    else:
        base, number, applied = snapshot, 0, spark.createDataFrame([], APPLIED)
    name = _version_name(number + 1)
    apply_changes(base, log).write.mode("overwrite").parquet(f"{root}/data/{name}")
    positions = applied.unionAll(log.select(TARGET, "seq")).groupBy("id").agg(F.max("last_seq").alias("last_seq"))
    positions.write.mode("overwrite").parquet(f"{root}/applied/{name}")
    return spark.read.schema(S.SLIP).parquet(f"{root}/data/{name}")
