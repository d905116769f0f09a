"""State store choice for the streaming operators.

Timers and list state keep several column families per operator, which only
the RocksDB state store provides. RocksDB also keeps state on local disk rather
than in executor memory, which suits per-key state that grows with the keys.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session names another one.

    The choice is read when a query first starts and is kept in its checkpoint.
    """
    if spark.conf.get(PROVIDER, DEFAULT) == DEFAULT:
        spark.conf.set(PROVIDER, ROCKSDB)
