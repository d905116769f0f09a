"""Removal of passages that an earlier document already has.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document
with a smaller id. The strings are compared in suffix order:

1. Documents are written once as blocks of a few megabytes.
2. Each string is represented by its smallest ``GRAM``-byte hash (its anchor), about
   one for every eighteen strings. Anchors are dealt to shards by hash, and a shard
   tells each block which of its anchors other blocks have too. Equal strings have
   equal anchors, so a string whose anchor no other document has cannot repeat.
3. The remaining strings go to the shard of their anchor, runs of neighbours as one
   piece of text, equal pieces of a block once. Strings without an equal hash in the
   shard are left out; the suffixes of the rest are put in order by a difference cover
   (``suffixes``), the pieces of some anchors at a time. Strings that are equal are
   neighbours there, and each learns the smallest document id of its equals.
4. Each block cuts what earlier documents have.

A passage that a third of all documents share reaches a shard once per block, not once
per document. Blocks and shards have a bounded size; their number grows with the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.arrays import ODD, flat_text, gram_hashes, mix, pack, slices, sliding_min, unpack, words8
from tidegate.llm.suffixes import packed_order, suffix_array
from tidegate.llm.tables import documents
from tidegate.session import run_dir

LENGTH = 50
GRAM = 16
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 4 << 20
#: Text of a shard that is looked at together; pieces with one anchor are never parted.
PART_BYTES = 1 << 19
STEP = 1 << 16
_LAST = np.iinfo(np.int64).max
_LOW32 = np.uint64(0xFFFFFFFF)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", BLOCK_BYTES):
        data, bounds = flat_text(part.column(1))
        keys = part.column(0).cast(pa.int64()).to_numpy(zero_copy_only=False)
        known = part.column(0).is_valid().to_numpy(zero_copy_only=False)
        keys = np.where(known, keys, 0).astype(np.int64)
        row = [[len(data)], [pack(keys)], [pack(known)], [pack(bounds)], [pack(data)]]
        names = ["size", "keys", "known", "bounds", "data"]
        yield pa.record_batch([pa.array(v) for v in row], names=names)


class Block:
    """The documents of one block and the runs of strings that share an anchor."""

    def __init__(self, keys: bytes, known: bytes, bounds: bytes, data: bytes, shards: int):
        self.keys, self.known = unpack(keys, np.int64), unpack(known, np.bool_)
        self.bounds, self.data = unpack(bounds, np.int64), unpack(data)
        # Rows without an id come after all others.
        self.order = np.where(self.known, self.keys, _LAST)
        count = len(self.data) - LENGTH + 1
        if count < 1:
            self.first = self.last = self.doc = self.index = np.empty(0, np.int64)
            self.code = self.codes = np.empty(0, np.uint64)
            self.several = np.empty(0, bool)
            return
        # The smallest hash of each string, hash and position as one number; in steps
        # that fit a processor's cache.
        low = np.uint64((1 << 30) - 1)
        at = np.empty(count, np.uint64)
        for start in range(0, count, STEP):
            grams = gram_hashes(self.data[start : start + STEP + LENGTH - 1], GRAM)
            here = np.arange(start, start + len(grams), dtype=np.uint64)
            at[start : start + STEP] = sliding_min((grams & ~low) | here, LENGTH - GRAM + 1)
        inside = np.ones(count, bool)
        across = (self.bounds[1:-1, None] - np.arange(1, LENGTH)).ravel()
        inside[across[(across >= 0) & (across < count)]] = False
        new = np.r_[True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], count] - 1
        runs = inside[first]
        self.first, self.last = first[runs], last[runs]
        self.doc = np.searchsorted(self.bounds, self.first, "right") - 1
        place = (at[self.first] & low).astype(np.int64)[:, None]
        heads = self.data[place + np.arange(GRAM)].view(np.uint64)
        anchors = mix(mix(heads[:, 0]) + heads[:, 1])
        shard = (anchors >> np.uint64(32)) % np.uint64(shards)
        self.code = shard << np.uint64(32) | anchors & _LOW32

        # Distinct anchors by shard, and which of them several documents here have.
        order, codes = packed_order(self.code, 32 + shards.bit_length())
        new = np.r_[True, codes[1:] != codes[:-1]][: len(codes)]
        self.codes, starts = codes[new].astype(np.uint64), np.flatnonzero(new)
        self.index = np.empty(len(order), np.int64)
        self.index[order] = np.cumsum(new) - 1
        docs = self.doc[order]
        self.several = docs[starts] != docs[np.r_[starts[1:], len(order)] - 1]

    def repeated(self, marks: dict[int, np.ndarray]) -> np.ndarray:
        """Runs whose anchor another document has, in this block or (``marks``) elsewhere."""
        bits = [marks[s] for s in sorted(marks)]
        elsewhere = np.concatenate(bits) if bits else np.zeros(len(self.codes), bool)
        return np.flatnonzero((elsewhere | self.several)[self.index])

    def pieces(self, runs: np.ndarray) -> Pieces:
        """The distinct pieces of ``runs`` by shard, each with its smallest document id."""
        first, size = self.first[runs], self.last[runs] + LENGTH - self.first[runs]
        shard, anchor = self.code[runs] >> np.uint64(32), self.code[runs] & _LOW32
        hashes = _piece_hashes(self.data, first, size)
        order = np.lexsort((hashes, anchor, shard))
        same, opens = _groups(hashes[order], self.code[runs][order])
        which = np.empty(len(runs), np.int64)
        which[order] = same
        one = order[opens]
        least = np.minimum.reduceat(self.order[self.doc[runs]][order], opens) if len(runs) else first
        return Pieces(which, shard[one].astype(np.int64), anchor[one].astype(np.uint32), least, first[one], size[one])


@dataclass
class Pieces:
    """Distinct pieces in the order of their shards; ``which`` has the piece of each run."""

    which: np.ndarray
    shard: np.ndarray
    anchor: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    size: np.ndarray


def _piece_hashes(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each piece of ``data``, over all its bytes, eight at a time."""
    value = size.astype(np.uint64)
    if len(first):
        words = np.lib.stride_tricks.sliding_window_view(data, 8)
        for offset in range(0, int(size.max()), 8):
            value = mix(value * ODD + words[first + np.minimum(offset, size - 8)].view(np.uint64)[:, 0])
    return value


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each row, rows of a group being neighbours, and where groups begin."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new) - 1, np.flatnonzero(new)


def _spread(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begin`` and the ``counts - 1`` numbers after it, for each in turn."""
    return np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)


def _blocks_of(table: pa.Table, shards: int) -> Block:
    row = table.select(["keys", "known", "bounds", "data"]).slice(0, 1).to_pylist()[0]
    return Block(**row, shards=shards)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each block's anchors of one shard, which ones another block has too."""
    codes = [unpack(c, np.uint32) for c in table["codes"].to_pylist()]
    merged = np.sort(np.concatenate(codes))
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    marks = []
    for own in codes:
        found = np.searchsorted(shared, own)
        found[found == len(shared)] = 0
        hit = shared[found] == own if len(shared) else np.zeros(len(own), bool)
        marks.append(pack(hit))
    return pa.table({"block": table["block"], "shard": table["shard"], "marks": marks, "lows": pa.nulls(len(marks), pa.binary())})


def _first_owners(table: pa.Table) -> pa.Table:
    """For every string of each block's pieces, the smallest document id that has it."""
    rows = table.select(["sizes", "docs", "anchors", "text"]).to_pylist()
    each = [unpack(row["sizes"], np.uint32).astype(np.int64) for row in rows]
    size = np.concatenate(each)
    docs = np.concatenate([unpack(row["docs"], np.int64) for row in rows])
    anchor = np.concatenate([unpack(row["anchors"], np.uint32) for row in rows])
    data = np.frombuffer(b"".join([zstandard.decompress(row["text"]) for row in rows]), np.uint8)
    first = np.cumsum(size) - size

    # Equal pieces of several blocks are judged once.
    hashes = _piece_hashes(data, first, size)
    order = np.lexsort((hashes, anchor))
    same, opens = _groups(hashes[order], anchor[order])
    which = np.empty(len(order), np.int64)
    which[order] = same
    one = order[opens]
    strings = size[one] - LENGTH + 1
    begin = np.cumsum(strings) - strings
    low = np.repeat(np.minimum.reduceat(docs[order], opens), strings) if len(one) else docs

    # Equal strings have equal anchors: a piece alone with its anchor has no others, and
    # the pieces of different anchors can be sorted apart.
    group, opens = _groups(anchor[one])
    members = np.diff(np.r_[opens, len(one)])
    several = np.flatnonzero(members[group] > 1)
    part = (np.cumsum(size[one][several]) // PART_BYTES)[np.searchsorted(group[several], group[several])]
    for own in np.split(several, _groups(part)[1][1:]):
        at = _spread(begin[own], strings[own])
        low[at] = _smallest_of_equals(data, first[one[own]], size[one[own]], low[at])
    lows = [
        pack(low[_spread(begin[own], strings[own])])
        for own in np.split(which, np.cumsum([len(sizes) for sizes in each])[:-1])
    ]
    return pa.table(
        {
            "block": table["block"],
            "shard": table["shard"],
            "marks": pa.nulls(len(lows), pa.binary()),
            "lows": lows,
        }
    )


def _smallest_of_equals(data: np.ndarray, first: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The least ``owner`` among equal strings, for all strings of the pieces in turn."""
    # Strings whose hash no other has are not sorted; the rest form pieces of their own.
    at = _spread(first, size - LENGTH + 1)
    hashes = _piece_hashes(data, at, np.full(len(at), LENGTH))
    order = np.argsort(hashes)
    same = np.flatnonzero(np.diff(hashes[order]) == 0)
    again = np.zeros(len(at), bool)
    again[order[same]] = again[order[same + 1]] = True
    if not len(same):
        return owner
    at = at[again]
    opens = np.flatnonzero(np.r_[True, np.diff(at) != 1])
    low = owner.copy()
    low[again] = _sorted_owners(data, at[opens], np.diff(np.r_[opens, len(at)]) + LENGTH - 1, owner[again])
    return low


def _sorted_owners(data: np.ndarray, first: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """``_smallest_of_equals`` by the order of all suffixes of the pieces."""
    data = data[_spread(first, size)]
    starts = np.ones(len(data), bool)
    starts[(np.cumsum(size)[:, None] - np.arange(1, LENGTH)).ravel()] = False
    number = np.where(starts, np.cumsum(starts) - 1, -1)

    order = suffix_array(data)
    order = order[starts[order]]
    packed = words8(data)
    opens = _groups(*(packed[order + offset] for offset in [*range(0, LENGTH - 8, 8), LENGTH - 8]))[1]
    found = number[order]
    smallest = np.minimum.reduceat(owner[found], opens)
    low = np.empty(len(order), np.int64)
    low[found] = np.repeat(smallest, np.diff(np.r_[opens, len(order)]))
    return low


def _marks(told: pa.Table, column: str) -> dict[int, bytes]:
    rows = zip(told["shard"].to_pylist(), told[column].to_pylist())
    return {shard: value for shard, value in rows if value is not None}


def _candidates(block: Block, told: pa.Table) -> tuple[np.ndarray, Pieces]:
    marks = {s: unpack(m, np.bool_) for s, m in _marks(told, "marks").items()}
    runs = block.repeated(marks)
    return runs, block.pieces(runs)


def _cut(block: Block, told: pa.Table) -> pa.Table:
    """What is left of each document of a block, and how much was removed."""
    runs, pieces = _candidates(block, told)
    raw = block.data.tobytes()
    steps = np.zeros(len(raw) + 1, np.int32)
    if len(runs):
        # Shards answer for their pieces in turn, and pieces are in the order of shards.
        lows = np.concatenate([unpack(low, np.int64) for _, low in sorted(_marks(told, "lows").items())])
        strings = pieces.size - LENGTH + 1
        begin = np.cumsum(strings) - strings
        counts = strings[pieces.which]
        low = lows[_spread(begin[pieces.which], counts)]
        starts = _spread(block.first[runs], counts)
        starts = starts[low < np.repeat(block.order[block.doc[runs]], counts)]
        steps[starts] += 1
        steps[starts + LENGTH] -= 1
    gone = np.cumsum(steps[:-1]) > 0
    opens = gone & ~np.r_[False, gone[:-1]]
    heads = block.bounds[:-1][block.bounds[:-1] < len(raw)]
    opens[heads] = gone[heads]
    removed, spans = (np.r_[0, np.cumsum(x)] for x in (gone, opens))
    a, b = block.bounds[:-1], block.bounds[1:]
    kept = [
        raw[i:j] if not n else block.data[i:j][~gone[i:j]].tobytes()
        for i, j, n in zip(a.tolist(), b.tolist(), (removed[b] - removed[a]).tolist())
    ]
    return pa.table(
        {
            "key": pa.array(block.keys, mask=~block.known),
            "n_bytes": b - a,
            "n_removed": removed[b] - removed[a],
            "n_spans": spans[b] - spans[a],
            "kept": pa.array(kept, pa.binary()),
        }
    )


def cut_repeats(df: DataFrame, key: str, text: str) -> DataFrame:
    """Cut from each text the passages that rows with a smaller ``key`` have.

    Returns ``key, n_bytes, n_removed, n_spans, kept`` per row; ``kept`` holds the
    remaining bytes. Strings are judged on the input, not on what is left, and never
    cross rows. Null texts count as empty. Rows with equal keys take nothing from each
    other; rows with a null key come after all others. Other columns are ignored.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "repeats")
    rows = df.select(df[key].cast("long").alias("key"), df[text].alias("text"))
    written = rows.mapInArrow(
        _to_blocks, "size long, keys binary, known binary, bounds binary, data binary"
    )
    written.withColumn("block", F.monotonically_increasing_id()).write.parquet(folder + "/blocks")
    blocks = spark.read.parquet(folder + "/blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                codes = _blocks_of(row, shards).codes
                own, starts = np.unique(codes >> np.uint64(32), return_index=True)
                parts = np.split((codes & _LOW32).astype(np.uint32), starts[1:]) if len(codes) else []
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(own), row["block"][0].as_py())),
                        pa.array(own.astype(np.int64)),
                        pa.array([pack(p) for p in parts], pa.binary()),
                    ],
                    names=["block", "shard", "codes"],
                )

    def pieces(left: pa.Table, told: pa.Table) -> pa.Table:
        block = _blocks_of(left, shards)
        _, found = _candidates(block, told)
        name, raw = left["block"][0].as_py(), block.data.tobytes()
        opens = _groups(found.shard)[1]
        out = [
            (
                name,
                int(found.shard[a]),
                pack(found.size[a:b].astype(np.uint32)),
                pack(found.doc[a:b]),
                pack(found.anchor[a:b]),
                pack(b"".join([raw[i : i + n] for i, n in zip(found.first[a:b].tolist(), found.size[a:b].tolist())])),
            )
            for a, b in zip(opens.tolist(), [*opens[1:].tolist(), len(found.shard)])
        ]
        columns = zip(*out) if out else [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["block", "shard", "sizes", "docs", "anchors", "text"],
        )

    def cut(left: pa.Table, told: pa.Table) -> pa.Table:
        return _cut(_blocks_of(left, shards), told)

    told = "block long, shard long, marks binary, lows binary"
    content = blocks.select("block", "keys", "known", "bounds", "data")
    marks = (
        content.mapInArrow(anchors, "block long, shard long, codes binary")
        .groupBy("shard")
        .applyInArrow(_shared_anchors, told)
    )
    marks.write.parquet(folder + "/marks")
    marks = spark.read.parquet(folder + "/marks")
    by_block = content.groupBy("block")
    lows = (
        by_block.cogroup(marks.groupBy("block"))
        .applyInArrow(pieces, "block long, shard long, sizes binary, docs binary, anchors binary, text binary")
        .groupBy("shard")
        .applyInArrow(_first_owners, told)
    )
    out = by_block.cogroup(marks.unionByName(lows).groupBy("block")).applyInArrow(
        cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return out.withColumnRenamed("key", key)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much earlier documents already have, and a digest of the rest."""
    cut = cut_repeats(documents(spark, data_dir), "doc_id", "text")
    return cut.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
