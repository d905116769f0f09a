"""Connected components of an edge table, by repeated exchange of neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.session import run_dir

EDGES_AT_ONCE = 1 << 20
LINKS = "a long, b long, own boolean, moved boolean"


def reduced(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges that reaches a smaller one, in order, and the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        left, right = root[ends[0]], root[ends[1]]
        if (left == right).all():
            break
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    below = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[below], nodes[root[below]]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a task as links from each node to the smallest that it reaches here.

    ``own`` marks nodes that stand in column ``a`` of the edges; ``moved`` tells whether the
    links differ from the edges.
    """
    a = b = own = np.empty(0, np.int64)
    moved, waiting = False, []

    def merge() -> None:
        nonlocal a, b, own, moved
        x, y = (np.concatenate([batch.column(i).to_numpy() for batch in waiting]) for i in (0, 1))
        own = np.union1d(own, x)
        x, y = np.r_[a, np.maximum(x, y)], np.r_[b, np.minimum(x, y)]
        a, b = reduced(x, y)
        at = np.minimum(np.searchsorted(a, x), len(a) - 1)
        moved = moved or bool(((a[at] != x) | (b[at] != y)).any())

    for batch in batches:
        if len(batch):
            waiting.append(batch)
        if sum(map(len, waiting)) >= EDGES_AT_ONCE:
            merge()
            waiting = []
    if waiting:
        merge()
    for start in range(0, len(a), EDGES_AT_ONCE):
        x, y = a[start : start + EDGES_AT_ONCE], b[start : start + EDGES_AT_ONCE]
        columns = [pa.array(x), pa.array(y), pa.array(np.isin(x, own)), pa.array(np.full(len(x), moved))]
        yield pa.record_batch(columns, names=["a", "b", "own", "moved"])


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns ``a``, ``b``, long).

    Returns ``node, component``. Edges are written first, so that a task that finds them in
    Python does not need a second worker to link them. Then each pass brings all neighbours
    of a node together and links them to the smallest node known there, until nothing
    changes; the number of passes grows with the logarithm of the longest chain. A pass is one exchange, in as many tasks as its links need, and its links
    are written to the shared job folder. Loops are allowed; an empty table gives an empty
    result.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    found, done = edges.where("a <> b").select("a", "b", F.lit(False).alias("own"), F.lit(True).alias("moved")), 0
    while True:
        found.write.parquet(f"{folder}/{done}")
        links = spark.read.schema(LINKS).parquet(f"{folder}/{done}")
        count, moved = links.agg(F.count(F.lit(1)), F.max("moved")).first()
        if not count or done and not moved:
            break
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tasks = max(spark.sparkContext.defaultParallelism, 2 * count // EDGES_AT_ONCE)
        found, done = both.repartition("a").coalesce(tasks).mapInArrow(_linked, LINKS), done + 1
    # A node stands in column ``a`` of one task only.
    links = links.where("own")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
