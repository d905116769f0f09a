"""Packing of documents into training sequences of a fixed length.

Best fit with conflicts: bins are kept in the order of their free room, and a text goes
to the fullest bin that still has room for it and holds neither a copy of it nor too much
of its source. The search starts at the tightest fit and moves on to the next bin until
one is compatible; only then is a new one opened.

What a bin holds is a bitmap. A source owns as many bits as it may have texts in one bin:
one, and more for a source whose share of the input needs it, so that a site with a third
of all texts can be packed as tightly as the others. Each cluster of copies owns one bit.

Texts are dealt to groups of a bounded size at random and packed there, so bins never
wait for texts elsewhere and copies meet only as often as their share demands.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.exact import lower_ascii
from tidegate.llm.tables import documents
from tidegate.llm.tokens import with_tokens
from tidegate.session import run_dir

LENGTH = 2048
GROUP_ROWS = 20_000
#: Room for uneven luck when a source's share of a bin is turned into a number of bits.
SLACK = 2.0


class Packer:
    """The open bins of one group, in order of (free room, number)."""

    def __init__(self, length: int, quota: dict[str | None, int]):
        self.length, self.quota = length, quota
        self.order: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.copies: dict[int, int] = {}
        self.first: dict[str | None, int] = {}
        self.used = 0

    def _slots(self, source: str | None) -> tuple[int, int]:
        """First bit of a source and the mask of all its bits."""
        count = self.quota.get(source, 1)
        if source not in self.first:
            self.first[source] = self.used
            self.used += count
        start = self.first[source]
        return start, ((1 << count) - 1) << start

    def place(self, size: int, source: str | None, cluster: int | None) -> tuple[int, int]:
        """Bin number and offset for a text of ``size`` tokens."""
        start, mask = self._slots(source)
        own = 1 << self.copies.setdefault(cluster, len(self.copies)) if cluster is not None else 0
        at = bisect_left(self.order, (size, -1))
        while at < len(self.order):
            room, name = self.order[at]
            if self.sources[name] & mask != mask and not self.clusters[name] & own:
                del self.order[at]
                break
            at += 1
        else:
            room, name = self.length, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        free = ~self.sources[name] & mask
        self.sources[name] |= free & -free
        self.clusters[name] |= own
        if room > size:
            insort(self.order, (room - size, name))
        return name, self.length - room


def _pack_group(table: pa.Table, length: int, quota: dict[str | None, int]) -> pa.Table:
    packer, out = Packer(length, quota), []
    rows = table.select(["key", "size", "source", "cluster", "pack"]).to_pylist()
    rows.sort(key=lambda r: (-r["size"], r["key"] is None, r["key"] or 0))
    count = Counter(row["cluster"] for row in rows)
    whole = 0
    for row in rows:
        # A text without copies in this group needs no bit.
        cluster = row["cluster"] if count[row["cluster"]] > 1 else None
        parts = max(1, math.ceil(row["size"] / length))
        for part in range(parts):
            size = min(length, row["size"] - part * length)
            if size == length:
                # Full pieces of long texts have a sequence to themselves.
                whole += 1
                name, offset = -whole, 0
            else:
                name, offset = packer.place(size, row["source"], cluster)
            out.append((row["key"], part, part * length, size, row["pack"], name, offset))
    names = ["key", "part", "first_token", "n_tokens", "pack", "bin", "bin_offset"]
    return pa.table([pa.array(c, table["key"].type if i == 0 else pa.int64()) for i, c in enumerate(zip(*out))], names=names)


def pack_documents(
    df: DataFrame, key: str, size: str, source: str, cluster: str, length: int = LENGTH
) -> DataFrame:
    """Place every text in a sequence of ``length`` tokens.

    Returns one row per piece: ``key, part, first_token, n_tokens, pack, bin,
    bin_offset``; a sequence is named by ``pack`` and ``bin``. Texts longer than a
    sequence are cut into full pieces and a rest. A null or zero ``size`` takes no room
    but still has a place; a null source is a source, a null ``cluster`` has no copies.
    Repeated rows are placed each. Other columns are ignored.
    """
    rows = df.select(
        df[key].alias("key"),
        F.coalesce(df[size], F.lit(0)).cast("long").alias("size"),
        df[source].alias("source"),
        F.coalesce(df[cluster].cast("long"), F.xxhash64(df[key], F.lit("alone"))).alias("cluster"),
    )
    shares = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("tokens"))
    total, tokens = shares.agg(F.sum("n"), F.sum("tokens")).first()
    per_bin = (total or 0) * length / max(tokens or 0, 1)
    # Only sources that need more than one bit: fewer than texts fit in a bin.
    often = shares.where(F.col("n") * (SLACK * per_bin / max(total or 0, 1)) > 1).collect()
    quota = {r["source"]: math.ceil(SLACK * per_bin * r["n"] / total) for r in often}
    packs = max(1, math.ceil((total or 0) / GROUP_ROWS))
    kind = df.schema[key].dataType.simpleString()
    out = (
        rows.withColumn("pack", F.pmod(F.xxhash64("key", "size"), F.lit(packs)))
        .groupBy("pack")
        .applyInArrow(
            lambda table: _pack_group(table, length, quota),
            f"key {kind}, part long, first_token long, n_tokens long, pack long, bin long, bin_offset long",
        )
    )
    return out.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed by their number of tokens, copies kept apart."""
    copies = F.xxhash64(lower_ascii(F.col("text"))).alias("copies")
    docs = documents(spark, data_dir).select("doc_id", "source", "text", copies)
    sized = with_tokens(docs, "text", byte_vocabulary()).select("doc_id", "source", "copies", F.size("tokens").alias("size"))
    # Packing reads the sizes several times.
    folder = run_dir(spark, "sizes")
    sized.write.parquet(f"{folder}/documents")
    return pack_documents(spark.read.parquet(f"{folder}/documents"), "doc_id", "size", "source", "copies")


def write_sequences(docs: DataFrame, key: str, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """The pieces of all texts with their tokens and their places in the training sequences.

    ``docs`` has a unique ``key``, ``doc_id``, ``text`` and ``source``. Returns one row per piece:
    ``key, doc_id, source, part, first_token, n_tokens, pack, bin, bin_offset, tokens``. The
    pieces of a sequence (``pack``, ``bin``), laid at their offsets, never overlap and fit in
    ``length``. Texts without tokens have one empty piece.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "sequences")
    copies = F.xxhash64(lower_ascii(F.col("text"))).alias("copies")
    with_tokens(docs.select(key, "doc_id", "source", "text", copies), "text", vocabulary).write.parquet(f"{folder}/tokens")
    coded = spark.read.parquet(f"{folder}/tokens")
    sized = coded.select(key, "source", "copies", F.size("tokens").alias("size"))
    placed = pack_documents(sized, key, "size", "source", "copies", length)
    tokens = F.slice("tokens", (F.col("first_token") + 1).cast("int"), F.col("n_tokens").cast("int"))
    return coded.join(placed, key).select(
        key, "doc_id", "source", "part", "first_token", "n_tokens", "pack", "bin", "bin_offset", tokens.alias("tokens")
    )


def byte_vocabulary() -> str:
    """The byte-level vocabulary file of TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        return f.read()
