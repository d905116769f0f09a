"""Arrays of numbers from many tasks, combined some at a time."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.arrays import unpack

#: Arrays that a task combines at once.
FAN_IN = 16


def pack_numbers(values: np.ndarray, rising: bool = False) -> bytes:
    """Compressed integers of the smallest fitting type; ``rising`` ones as their steps."""
    if rising:
        values = np.diff(values, prepend=0)
    if len(values):
        values = values.astype(np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max())))
    return bytes([ord(values.dtype.char), rising]) + zstandard.compress(values.tobytes(), 3)


def unpack_numbers(data: bytes) -> np.ndarray:
    """The integers that ``pack_numbers`` was given."""
    values = unpack(data[2:], chr(data[0])).astype(np.int64)
    return np.cumsum(values) if data[1] else values


def combine_in_tree(rows: DataFrame, parts: int, combine: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """One array per shard from many (``shard, part, data``), combined some at a time."""

    def together(table: pa.Table) -> pa.Table:
        data = pack_numbers(combine([unpack_numbers(d) for d in table["data"].to_pylist()]))
        return pa.table({"shard": table["shard"][:1], "part": table["part"][:1], "data": pa.array([data], pa.binary())})

    while True:
        rows = rows.groupBy("shard", "part").applyInArrow(together, "shard int, part long, data binary")
        if parts == 1:
            return rows.drop("part")
        parts = math.ceil(parts / FAN_IN)
        rows = rows.withColumn("part", F.pmod("part", F.lit(parts)))
