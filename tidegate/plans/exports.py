"""Ordered text logs written in parallel: the change log and the table archive.

Files are written by many tasks at once. A range shuffle on the order columns
gives task ``i`` the ``i``-th slice of the order, Spark names its file after the
task (``part-0000i``), and each task sorts its slice, so reading the files in
name order and their lines in order gives the whole log in order. No single
writer is needed. Range partitioning on ``seq`` also clusters equal positions,
so dropping repeated deliveries costs no second shuffle.

Each value becomes one line. A text that has line breaks itself, or starts with a quotation
mark, is written as a JSON string, so every line reads back as exactly one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegate.operators.scan import order_bucket, row_numbers
from tidegate.session import run_dir
from tidegate.sources import cdc
from tidegate.sources.tables import changes, slips


# Lines per written file: files, and the tasks writing them, grow with the log.
LINES_PER_FILE = 2_000_000


def file_count(df: DataFrame, lines_per_file: int = LINES_PER_FILE) -> int:
    """How many ordered files to write for ``df``: at least the session's shuffle
    partitions, more as the rows grow (one count; pass only the order columns)."""
    rows = df.agg(F.count(F.lit(1))).first()[0]
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-rows // lines_per_file))


def as_line(text: Column) -> Column:
    """A text as one line."""
    whole = F.to_json(F.struct(text.alias("t")))
    quoted = F.substr(whole, F.lit(len('{"t":') + 1), F.length(whole) - len('{"t":}'))
    return F.when(text.rlike(r'[\n\r]|\A"'), quoted).otherwise(text)


def text_of(line: Column) -> Column:
    """The text that ``as_line`` wrote."""
    read = F.from_json(F.concat(F.lit('{"t":'), line, F.lit("}")), "t string")["t"]
    return F.when(line.startswith('"'), read).otherwise(line)


def write_ordered_lines(
    df: DataFrame, order: list[str], value: str, path: str, partitions: int | None = None
) -> None:
    """Write ``value`` as text lines whose file-name and line order follow ``order``.

    What an earlier, stopped run left at ``path`` is replaced."""
    n = partitions or file_count(df.select(*order))
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(as_line(F.col(value)).alias(value))
        .write.mode("overwrite")
        .text(path)
    )


SNAPSHOT = "/0-snapshot/"


def read_ordered_lines(spark: SparkSession, archive: str, log: DataFrame) -> DataFrame:
    """``line_no``, ``seq`` and ``value`` of written files, in name and line order.

    Text lines carry no position, so theirs are those of ``log`` (``seq``) by rank, after the
    lines of a snapshot; a line missing from the files shifts the rest and shows.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(archive)
    lines = text.select(
        text_of(F.col("value")).alias("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
    )
    # A file is as large as one writing task, so its lines can be counted in one.
    within = Window.partitionBy("file").orderBy("block", "at")
    counts = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("start"))
    numbered = lines.withColumn("n", F.row_number().over(within)).join(starts, "file").select(
        (F.col("start") + F.col("n")).alias("line_no"), "value", (~F.col("file").contains(SNAPSHOT)).alias("log")
    )
    shift = numbered.where(~F.col("log")).count()
    ranked = row_numbers(log, ["seq"], order_bucket(log, "seq"), "rank")
    seqs = ranked.select((F.col("rank") + shift).alias("line_no"), "seq")
    return numbered.join(seqs, "line_no", "left").select("line_no", "seq", "value")


def export_log(changes_df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write the whole change log, every table, in ``seq`` order; return ``line_no``, ``seq``
    and ``value`` of the written lines, read back."""
    n = partitions or file_count(changes_df.select("seq"))
    log = changes_df.where(F.col("value").isNotNull())
    # One range shuffle both removes repeats and orders the files.
    ranged = log.repartitionByRange(n, "seq").dropDuplicates(["seq"]).sortWithinPartitions("seq")
    ranged.select(as_line(F.col("value")).alias("value")).write.mode("errorifexists").text(path)
    return read_ordered_lines(changes_df.sparkSession, path, log.select("seq").distinct())


def archive_lines(slips_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Lines of the table archive: each table row as a snapshot envelope in id
    order, then each captured change text (bare or wrapped, decodable or not) in
    ``seq`` order, with ``_phase`` and ``_position`` giving the order."""
    snap = cdc.snapshot_envelopes(slips_df).select(
        F.lit(None).cast("long").alias("seq"),
        "value",
        F.lit(0).alias(cdc.PHASE),
        F.col("id").alias(cdc.POSITION),
    )
    log = (
        cdc.parse(changes_df)
        .where(cdc.is_captured())
        .select("seq", "value", F.lit(1).alias(cdc.PHASE), F.col("seq").alias(cdc.POSITION))
        .dropDuplicates(["seq"])
    )
    return snap.unionByName(log)


def export_archive(
    slips_df: DataFrame, changes_df: DataFrame, path: str, partitions: int | None = None
) -> DataFrame:
    """Write snapshot plus captured change log as one ordered JSON log; return
    ``line_no``, ``seq`` and ``value`` of the written lines."""
    lines = archive_lines(slips_df, changes_df)
    write_ordered_lines(lines, [cdc.PHASE, cdc.POSITION], "value", path, partitions)
    return describe_archive(slips_df, changes_df)


def describe_archive(slips_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """``line_no``, ``seq`` and ``value`` of the archive's lines, in its order."""
    lines = archive_lines(slips_df, changes_df)
    bucket = cdc.feed_bucket(slips_df, changes_df)
    return row_numbers(lines, [cdc.PHASE, cdc.POSITION], bucket, "line_no").select(
        "line_no", "seq", "value"
    )


def ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log as ordered text files; describe the written lines."""
    path = f"{run_dir(spark, 'ordered_export')}/log"
    return export_log(changes(spark, data_dir), path)


def cdc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive snapshot and change log as one ordered log of JSON envelopes."""
    path = f"{run_dir(spark, 'cdc_archive')}/archive"
    return export_archive(slips(spark, data_dir), changes(spark, data_dir), path)


# --- Result SQL (DuckDB) -------------------------------------------------

ORDERED_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY seq) AS line_no, seq, value
FROM (SELECT seq, any_value(value) AS value FROM slip_changes
      WHERE value IS NOT NULL GROUP BY seq)
"""
