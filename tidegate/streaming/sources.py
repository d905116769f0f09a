"""Stream readers over stored tables and landing folders, with fixed schemas.

A table may be one Parquet file or a folder of files; a file stream reads new
files as they land, oldest first, up to a number of bytes or files per micro-batch,
which bounds the rows a batch (and a hot key within it) brings to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidegate.sources.tables import TABLES, table_path

#: Bytes of files that a micro-batch reads unless the caller says otherwise.
BATCH_BYTES = 8 << 30


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing folder on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None,
    max_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file), at most
    ``max_files`` per micro-batch, else ``max_bytes`` (``None``: all that have landed)."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if is_folder(spark, path):
        # Files may land in nested folders, one per delivery.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream one stored input table with its fixed schema."""
    return parquet_stream(spark, table_path(data_dir, name), TABLES[name], max_files)
