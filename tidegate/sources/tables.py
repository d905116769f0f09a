"""Readers of the four stored inputs, each with its fixed schema.

Tables are Parquet, one file or folder per table under a data folder. Giving the
schema skips inference and lets Catalyst prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidegate import schemas as S

TABLES: dict[str, T.StructType] = {
    "bet_slip": S.SLIP,
    "slip_changes": S.CHANGE,
    "sensor_readings": S.READING,
    "gate_switches": S.SWITCH,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def slips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bet_slip")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slip_changes")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gate_switches")
