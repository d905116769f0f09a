"""Near-duplicate documents by MinHash with tensored bands.

A document is the set of its distinct five-word shingles. Documents are linked when
their sets share at least three quarters of their union.

Two small collections of bands are computed, ``LEFT`` of three hashes and ``RIGHT`` of
two. A table key is a pair of one band from each, so 14 + 9 bands (60 hashes) serve 126
tables, which plain banding would compute from 630 hashes. A pair at the threshold
meets in some table with probability 0.999, a pair at 0.8 with 0.99986.

Documents that meet form families: each joins the smallest id under its key, first
within a task, then overall, so a key with any number of documents costs one row per
task and document. The links of a family are then decided on full sets.

Texts with common boilerplate meet by chance, and many of them end up in one family. So
families of more than ``CLOSE`` members are first cut by their rarest shingles: two sets that
share three quarters of their union must share one of the rarest quarter of either. Members
without such a shingle in common part, and nothing is lost. What is still larger than ``FAMILY``
members is compared block against block, so that no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.arrays import FINE_BYTES, ODD, flat_text, mix, pack, slices, unpack
from tidegate.llm.components import components, reduced
from tidegate.llm.tables import documents
from tidegate.llm.trees import FAN_IN, combine_in_tree, pack_numbers, unpack_numbers
from tidegate.llm.words import word_hashes
from tidegate.session import run_dir

WORDS = 5
LEFT, RIGHT = (14, 3), (9, 2)
FAMILY = 4000
CODES_AT_ONCE = 1 << 20
#: Members above which a family is cut by rare shingles, and the counters that tell them.
CLOSE, COUNTER_BITS = 250, 20
#: Bits that tell which texts are compared: in pages of so many, and at most (16 MB).
PAGE_BITS, MOST_BITS = 1 << 15, 1 << 27


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of the texts, and the offsets of each text's.

    A text of fewer than five words is one shingle; a text without words has none.
    Shingles may repeat.
    """
    hashes, first = word_hashes(data, bounds)
    counts = np.diff(first)
    per = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    out = np.r_[0, np.cumsum(per)]
    begin = np.repeat(first[:-1] - out[:-1], per) + np.arange(out[-1])
    length = np.repeat(np.minimum(counts, WORDS), per)
    padded = np.r_[hashes, np.zeros(WORDS, np.uint64)]
    value = length.astype(np.uint64)
    for i in range(WORDS):
        value = np.where(i < length, mix(value * ODD + padded[begin + i]), value)
    return value, out


def distinct(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct values of each run between ``bounds``."""
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = np.sort(values[a:b])
        out.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
    return out


def _band_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Table keys of each set, one column per pair of a left and a right band."""
    seeds = mix(np.arange(1, 1 + LEFT[0] * LEFT[1] + RIGHT[0] * RIGHT[1], dtype=np.uint64)) | np.uint64(1)
    seeds = iter(seeds.tolist())
    bands = []
    for count, size in (LEFT, RIGHT):
        own = []
        for _ in range(count):
            band = np.zeros(len(starts), np.uint64)
            for _ in range(size):
                turned = values * np.uint64(next(seeds))
                turned ^= turned >> np.uint64(32)
                turned *= ODD
                band = mix(band * ODD + np.minimum.reduceat(turned, starts))
            own.append(band)
        bands.append(own)
    pairs = [
        mix(a * ODD + b + np.uint64(i * RIGHT[0] + j))
        for i, a in enumerate(bands[0])
        for j, b in enumerate(bands[1])
    ]
    return np.stack(pairs, 1)


def _digests(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Size of each set and two sums of hashes that stand for the whole set."""
    sets = distinct(values, bounds)
    sums = [[int(f(s).sum(dtype=np.uint64)) if len(s) else None for s in sets] for f in (np.array, mix)]
    sizes = pa.array([len(s) for s in sets], pa.int64())
    return [sizes, *(pa.array(x, pa.uint64()).view(pa.int64()) for x in sums)]


def _stars(codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of each key to the smallest that shared codes reach; the codes and their smallest keys."""
    order = np.lexsort((keys, codes))
    codes, keys = codes[order], keys[order]
    new = np.r_[True, codes[1:] != codes[:-1]][: len(codes)]
    least = keys[new][np.cumsum(new) - 1]
    links = np.stack(reduced(keys[keys != least], least[keys != least]), 1)
    return links, codes[new], keys[new]


def _rows(kind: str, **columns: pa.Array) -> pa.RecordBatch:
    """Sketch rows of one kind; columns not given are null."""
    size = len(next(iter(columns.values())))
    whole = {n: pa.int64() for n in ("a", "b", "s1", "s2")} | {n: pa.binary() for n in ("codes", "keys")}
    values = [columns.get(n, pa.nulls(size, t)) for n, t in whole.items()]
    return pa.record_batch([pa.array([kind] * size, pa.string()), *values], names=["kind", *whole])


def _tables(codes: list[np.ndarray], keys: list[np.ndarray], shards: int) -> Iterator[pa.RecordBatch]:
    """Links among the documents at hand, and what they add to each shard of the tables."""
    links, code, least = _stars(np.concatenate(codes), np.concatenate(keys))
    yield _rows("link", a=pa.array(links[:, 0]), b=pa.array(links[:, 1]))
    shard = (code >> np.uint64(32)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    own, starts = np.unique(shard[order], return_index=True)
    packed = [
        pa.array([pack(part) for part in np.split(column[order], starts[1:])], pa.binary())
        for column in (code.astype(np.uint32), least)
    ]
    yield _rows("entry", a=pa.array(own.astype(np.int64)), codes=packed[0], keys=packed[1])


def _sketches(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Rows of three kinds from one reading of the texts.

    ``document``: key (a), size of its set (b), two sums that stand for the set.
    ``link``: two keys that share a table key. ``entry``: for a shard (a) of the tables,
    packed table keys and the smallest document under each.
    """
    codes: list[np.ndarray] = []
    keys: list[np.ndarray] = []
    waiting = 0
    for part in slices(batches, "text", FINE_BYTES):
        values, bounds = shingles(*flat_text(part.column(1)))
        ids = part.column(0)
        size, s1, s2 = _digests(values, bounds)
        yield _rows("document", a=ids, b=size, s1=s1, s2=s2)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            table = _band_keys(values, bounds[full])
            known = ids.is_valid().to_numpy(zero_copy_only=False)[full]
            codes.append(table[known].ravel())
            keys.append(np.repeat(ids.fill_null(0).to_numpy()[full][known], table.shape[1]))
            waiting += len(codes[-1])
        if waiting >= CODES_AT_ONCE:
            yield from _tables(codes, keys, shards)
            codes, keys, waiting = [], [], 0
    if waiting:
        yield from _tables(codes, keys, shards)


def _meet(table: pa.Table) -> pa.Table:
    """Links between documents whose tasks found them under one table key."""
    codes = np.concatenate([unpack(c, np.uint32) for c in table["codes"].to_pylist()])
    keys = np.concatenate([unpack(k, np.int64) for k in table["keys"].to_pylist()])
    links, _, _ = _stars(codes, keys)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _linked(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the pairs that share three quarters of their union.

    Searches outwards from each set and compares only with sets not yet reached, so a
    group of many alike sets costs little more than one comparison each.
    """
    flat, names = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    names = np.split(names, np.cumsum(sizes)[:-1])
    mark = np.zeros(len(flat), bool)
    left, out = np.arange(len(sets)), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        joined, starts = None, None
        while queue and len(left):
            at = queue.pop()
            if joined is None:
                joined = np.concatenate([names[i] for i in left.tolist()])
                starts = np.r_[0, np.cumsum(sizes[left])[:-1]]
            mark[names[at]] = True
            common = np.add.reduceat(mark[joined], starts, dtype=np.int64)
            mark[names[at]] = False
            near = 100 * common >= 75 * (sizes[at] + sizes[left] - common)
            if near.any():
                found = left[near].tolist()
                out += [(i, at) for i in found]
                queue += found
                left, joined = left[~near], None
    return out


def _verify(table: pa.Table) -> pa.Table:
    """Links within each family of a group, decided on full sets."""
    table = table.combine_chunks()
    keys = table["key"].to_numpy()
    family = table["family"].to_numpy()
    order = np.argsort(family, kind="stable")
    sets: list[np.ndarray] = []
    for part in slices(table.select(["text"]).to_batches(), "text", FINE_BYTES):
        sets += distinct(*shingles(*flat_text(part.column(0))))
    out: list[tuple[int, int]] = []
    for group in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
        links = _linked([sets[i] for i in group.tolist()])
        out += [(int(keys[group[a]]), int(keys[group[b]])) for a, b in links]
    a, b = reduced(*np.array(out, np.int64).reshape(-1, 2).T)
    return pa.table({"a": a, "b": b})


def _counters(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _how_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: how many of its texts hold shingles of each counter."""
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for part in slices(batches, "text"):
        sets = distinct(*shingles(*flat_text(part.column(1))))
        total += np.bincount(_counters(np.concatenate(sets)), minlength=len(total))
    if total.any():
        task = TaskContext.get().partitionId()
        columns = [pa.array([0], pa.int32()), pa.array([task], pa.int64()), pa.array([pack_numbers(total)], pa.binary())]
        yield pa.record_batch(columns, names=["shard", "part", "data"])


def _rare(batches: Iterator[pa.RecordBatch], common: bytes, shards: int) -> Iterator[pa.RecordBatch]:
    """Texts under their rarest shingles, as rows of ``_tables``.

    Any order of shingles that is the same for all texts keeps every link; rare ones first
    keeps the rest apart.
    """
    counts = unpack_numbers(common)
    for part in slices(batches, "text"):
        values, bounds = shingles(*flat_text(part.column(1)))
        sets = distinct(values, bounds)
        sizes = np.array([len(s) for s in sets])
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.lexsort((flat, counts[_counters(flat)], owner))
        rank = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # At most a quarter, less the share that must be common, plus one.
        first = rank <= np.repeat(sizes - (3 * sizes + 3) // 4, sizes)
        yield from _tables([flat[order][first]], [part.column(0).to_numpy()[owner[first]]], shards)


SKETCH = "kind string, a long, b long, s1 long, s2 long, codes binary, keys binary"


def _met(sketches: DataFrame) -> DataFrame:
    """Links between documents that share a table key, within a task or across tasks."""
    far = (
        sketches.where("kind = 'entry'")
        .select(F.col("a").alias("shard"), "codes", "keys")
        .groupBy("shard")
        .applyInArrow(_meet, "a long, b long")
    )
    return sketches.where("kind = 'link'").select("a", "b").unionAll(far)


def _likely(rows: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """``rows`` without most of those whose key is not in ``nodes``, so that few texts are shuffled.

    One bit for each hash of a key tells; about eight for each of ``count`` rows, up to ``MOST_BITS``.
    """
    bits = min(MOST_BITS, -(-8 * max(1, count) // PAGE_BITS) * PAGE_BITS)

    def place(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(bits))

    at = nodes.select(place("node").alias("at"))
    pages = at.groupBy(F.floor(F.col("at") / PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(F.col("at") % PAGE_BITS).alias("bits")
    )
    told = np.zeros((bits // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, own in pages.collect():
        told[page] = np.frombuffer(own, np.uint8)
    packed = pack(told)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = unpack(packed)
        for batch in batches:
            at = batch.column(2).to_numpy()
            hit = marks[at >> 3] >> (at & 7).astype(np.uint8) & 1
            yield batch.select(["key", "text"]).filter(pa.array(hit.astype(bool)))

    return rows.select("key", "text", place("key").alias("at")).mapInArrow(known, "key long, text string")


def _cut_families(rows: DataFrame, members: DataFrame, folder: str, count: int) -> DataFrame:
    """``members`` (``node, component``) with large families cut where no rare shingle is shared."""
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = members.join(sizes, "component")
    large = members.where(F.col("size") > CLOSE)
    if large.isEmpty():
        return members.select("node", "component")
    near = _likely(rows, large, count)
    # Read twice, and each time by a task with one Python worker.
    near.join(large.select("node"), F.col("key") == F.col("node"), "left_semi").write.parquet(f"{folder}/large")
    texts = rows.sparkSession.read.schema("key long, text string").parquet(f"{folder}/large")
    texts.mapInArrow(_how_common, "shard int, part long, data binary").write.parquet(f"{folder}/common")
    counted = rows.sparkSession.read.parquet(f"{folder}/common")
    tasks = counted.count()
    small = members.where(F.col("size") <= CLOSE).select("node", "component")
    if not tasks:
        return small
    parts = max(1, -(-tasks // FAN_IN))
    # A fixed number of counters, however many texts there are.
    common = combine_in_tree(
        counted.withColumn("part", F.pmod("part", F.lit(parts))), parts, lambda found: np.sum(found, axis=0)
    ).first()["data"]
    # About a quarter of all shingles are rare ones.
    shards = max(tasks, int(unpack_numbers(common).sum()) // (4 * CODES_AT_ONCE))
    texts.mapInArrow(lambda batches: _rare(batches, bytes(common), shards), SKETCH).write.parquet(f"{folder}/rare")
    return small.unionByName(components(_met(rows.sparkSession.read.schema(SKETCH).parquet(f"{folder}/rare"))))


def near_groups(df: DataFrame, key: str, text: str) -> DataFrame:
    """Group the rows of near-duplicate texts: ``key, n_shingles, component_id, kept``.

    ``component_id`` is the smallest key that links reach and ``kept`` marks that row.
    A-Z and a-z count alike and words end at ASCII white space. A text of fewer than
    five words is one shingle; null texts and texts without words are linked with
    nothing. Rows with a null key are linked with nothing and have no component; rows
    with equal keys share their links. Other columns are ignored.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "near")
    rows = df.select(df[key].cast("long").alias("key"), df[text].alias("text"))
    count = rows.count()
    shards = max(1, count * LEFT[0] * RIGHT[0] // CODES_AT_ONCE)
    rows.mapInArrow(
        lambda batches: _sketches(batches, shards),
        SKETCH,
    ).write.partitionBy("kind").parquet(f"{folder}/sketches")
    sketches = spark.read.schema(
        "a long, b long, s1 long, s2 long, codes binary, keys binary, kind string"
    ).parquet(f"{folder}/sketches")
    sets = sketches.where("kind = 'document'").select(F.col("a").alias("key"), F.col("b").alias("n"), "s1", "s2")
    families = components(_met(sketches))

    # Of documents with equal sets the smallest key stands for all.
    alike = sets.where("n > 0 and key is not null").groupBy("s1", "s2", "n").agg(F.min("key").alias("first"))
    members = families.join(alike, F.col("node") == F.col("first")).select("node", "component")
    members.write.parquet(f"{folder}/members")
    members = spark.read.schema("node long, component long").parquet(f"{folder}/members")
    members = _cut_families(rows, members, folder, count)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    placed = members.join(sizes, "component").select(
        "node", F.col("component").alias("family"), F.ceil(F.col("size") / FAMILY).cast("int").alias("parts")
    )
    # A family of several parts is compared part against part; small ones share tasks.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(
            F.col("family").alias("group"), F.least(part, other).alias("i"), F.greatest(part, other).alias("j")
        ),
    )
    packs = max(1, count // FAMILY)
    shared = F.struct(F.pmod(F.xxhash64("family"), F.lit(packs)).alias("group"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    placed = placed.select(
        "node", "family", F.explode(F.when(F.col("parts") == 1, F.array(shared)).otherwise(pairs)).alias("at")
    )
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.schema(placed.schema).parquet(f"{folder}/placed")
    links = (
        _likely(rows, placed, count).join(placed, F.col("key") == F.col("node"))
        .select("at.*", "key", "family", "text")
        .groupBy("group", "i", "j")
        .applyInArrow(_verify, "a long, b long")
    )
    found = components(links)
    named = alike.join(found, F.col("first") == F.col("node"), "left").select(
        "s1", "s2", F.col("n").alias("size"), F.coalesce("component", "first").alias("component_id")
    )
    same = (sets["s1"] == named["s1"]) & (sets["s2"] == named["s2"]) & (sets["n"] == named["size"])
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return sets.join(named, same, "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("key") == component, F.lit(False)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate texts over all documents."""
    return near_groups(documents(spark, data_dir), "doc_id", "text")
