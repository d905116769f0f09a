"""How the tokens of two tokenizers correspond, counted over all texts.

A byte-level tokenizer (A) and a piece tokenizer (B) split the same bytes. Where tokens of
both end at one byte, the text is cut into groups; every A token of a group is linked with
every B token of it. For each linked pair of ids, the number of texts that hold it is
counted over all texts, and texts are then described by these counts.

First pass: texts are encoded in blocks of about a megabyte, and each block lists its
distinct pairs. The pairs are dealt to a fixed number of shards by their A id. Each shard
hashes its distinct pairs perfectly to 0, 1, 2, ..., so a block's counts are a dense vector,
and vectors are summed in a tree. Second pass: each block asks the shards for the counts of
its pairs, found by hash and verified by key, and aligns its texts again to use them. Ids are
written after the first pass, so texts are encoded once.

The number of pairs is bounded by the two vocabularies, not by the texts. A block sends one
row to each shard, however often a pair occurs in it.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.arrays import slices
from tidegate.llm.perfect import PerfectHash
from tidegate.llm.tables import documents
from tidegate.llm.tokens import ByteTokenizer
from tidegate.llm.trees import combine_in_tree, pack_numbers, unpack_numbers
from tidegate.session import run_dir

SHARDS = 32
BLOCK_BYTES = 1 << 20
#: Blocks whose pairs a task takes at once.
PART_BLOCKS = 4096
#: Links that are spelled out at once.
LINKS = 2_000_000
#: Words whose pieces a Python worker remembers.
KNOWN_WORDS = 150_000
IDS = np.dtype(np.uint32)
# Blanks side by side or at an end, and the sign that stands for a blank in pieces.
_ODD_BLANKS = re.compile("^ |  | $|▁")


def _distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][: len(values)]]


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a = ByteTokenizer(byte_vocabulary)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = self.a.spelled
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces
        ]
        self.a_length = np.array([*map(len, self.a_bytes)])
        self.b_length = np.array([*map(len, self.b_bytes)])
        self.single = not any(re.search("[^▁]▁", p) for _, p in pieces)
        self.known: dict[str, bytes | None] = {}
        # Ids with the sign after them: within their half of a group, or at its end.
        self.names = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.names += [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]

    def encode_pieces(self, texts: list[str]) -> list[bytes | None]:
        """Ids of the piece tokenizer as bytes of ``IDS``; ``None`` where the text's bytes are not given back.

        No piece holds a blank behind another sign, so words between single blanks are encoded
        each by itself, once for all their uses.
        """
        split = [t.split(" ") if self.single and not _ODD_BLANKS.search(t) else None for t in texts]
        used = set().union(*filter(None, split))
        if len(self.known) + len(used) > KNOWN_WORDS:
            # Words that are still in use stay.
            self.known = {word: self.known[word] for word in used & self.known.keys()}
        new = list(used - self.known.keys())
        self.known.update(zip(new, self._pieces(new)))
        whole = iter(self._pieces([t for t, words in zip(texts, split) if words is None]))
        out = []
        for words in split:
            ids = [next(whole)] if words is None else list(map(self.known.__getitem__, words))
            out.append(None if None in ids else b"".join(ids))
        return out

    def _pieces(self, texts: list[str]) -> list[bytes | None]:
        spelled = self.b_bytes.__getitem__
        return [
            np.array(ids, IDS).tobytes() if b"".join(map(spelled, ids)) == b" " + text.encode() else None
            for text, ids in zip(texts, self.b.encode(texts, num_threads=1))
        ]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both for a blank and each text, one text after the other, and how many each text has.

        Texts whose pieces do not give back their bytes have none; the byte-level tokenizer
        gives back any text.
        """
        texts = [t or "" for t in texts]
        b = [ids if t else b"" for t, ids in zip(texts, self.encode_pieces(texts))]
        a = [self.a.encode(" " + t) if ids else [] for t, ids in zip(texts, b)]
        n_a, n_b = np.array([*map(len, a)]), np.array([len(ids or b"") // IDS.itemsize for ids in b])
        flat = np.fromiter(chain.from_iterable(a), IDS, int(n_a.sum()))
        return flat, np.frombuffer(b"".join(ids or b"" for ids in b), IDS), n_a, n_b


@lru_cache(maxsize=1)
def _tokenizers(byte_vocabulary: str, piece_model: bytes) -> Tokenizers:
    return Tokenizers(byte_vocabulary, piece_model)


class Aligned:
    """Groups and links of the texts of a block, whose ids follow each other in ``a`` and ``b``."""

    def __init__(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, a_length: np.ndarray, b_length: np.ndarray):
        self.a, self.b, self.width = a.astype(np.int64), b.astype(np.int64), len(b_length)
        a_end, b_end = np.cumsum(a_length[self.a]), np.cumsum(b_length[self.b])
        # Groups end where tokens of both end.
        ends_a, ends_b = np.zeros((2, a_end[-1] + 1 if len(a_end) else 1), bool)
        ends_a[a_end], ends_b[b_end] = True, True
        self.a_group, self.b_group = (np.cumsum(last) - last for last in (ends_b[a_end], ends_a[b_end]))
        self.in_a, self.in_b = np.bincount(self.a_group), np.bincount(self.b_group)
        self.a_start, self.b_start = np.cumsum(self.in_a) - self.in_a, np.cumsum(self.in_b) - self.in_b
        self.text = np.repeat(np.arange(len(n_a)), n_a)
        self.partners = self.in_b[self.a_group]
        # Texts end where both tokens end, so a group lies in the text of its first A token.
        self.n_groups = np.bincount(self.text[self.a_start], minlength=len(n_a))
        self.n_links = np.diff(np.r_[0, np.cumsum(self.partners)][np.r_[0, np.cumsum(n_a)]])

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text and pair (A id times B's vocabulary size, plus B id) of each link, some at a time."""
        total = np.r_[0, np.cumsum(self.partners)]
        start = 0
        while start < len(self.a):
            end = max(start + 1, int(np.searchsorted(total, total[start] + LINKS, "right")) - 1)
            count = self.partners[start:end]
            which = np.repeat(np.arange(start, end), count)
            step = np.arange(len(which)) - np.repeat(total[start:end] - total[start], count)
            partner = self.b[self.b_start[self.a_group[which]] + step]
            yield self.text[which], self.a[which] * self.width + partner
            start = end

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs, and how many texts hold each."""
        base = np.int64(len(self.n_links) + 1)
        held = [_distinct(pair * base + text) for text, pair in self.links()]
        if not held:
            return self.a, self.a
        pair = (held[0] if len(held) == 1 else _distinct(np.concatenate(held))) // base
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        return pair[first], np.diff(np.r_[first, len(pair)])

    def digests(self, tools: Tokenizers) -> list[str]:
        """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        # The last token of a group's half has another sign after it than a comma.
        half_a, half_b = (np.r_[g[1:] != g[:-1], True][: len(g)] for g in (self.a_group, self.b_group))
        code = np.empty(len(self.a) + len(self.b), np.int64)
        code[np.arange(len(self.a)) + self.b_start[self.a_group]] = 2 * self.a + half_a
        before = (self.a_start + self.in_a)[self.b_group]
        code[np.arange(len(self.b)) + before] = 2 * (self.b + len(tools.a_bytes)) + half_b
        parts = list(map(tools.names.__getitem__, code.tolist()))
        tokens = self.in_a + self.in_b
        ends = np.r_[0, np.cumsum(tokens)][np.r_[0, np.cumsum(self.n_groups)]].tolist()
        whole = ["".join(parts[i:j])[:-1] for i, j in zip(ends[:-1], ends[1:])]
        return [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in whole]


def _encode_block(part: pa.RecordBatch, tools: Tokenizers, block: int) -> pa.RecordBatch:
    """One row with the texts of a block, and one row per shard with its distinct pairs."""
    a, b, n_a, n_b = tools.encode(part.column(1).to_pylist())
    aligned = Aligned(a, b, n_a, tools.a_length, tools.b_length)
    texts = pa.StructArray.from_arrays(
        [part.column(0), pa.array(n_a), pa.array(n_b), pa.array(aligned.n_groups), pa.array(aligned.n_links),
         pa.array(aligned.digests(tools), pa.string())],
        ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"],
    )
    pairs, held = aligned.pairs()
    shard = pairs // len(tools.b_bytes) % SHARDS
    sent = [i for i in range(SHARDS) if (shard == i).any()]
    rows = 1 + len(sent)
    return pa.record_batch(
        [
            pa.array([block] * rows, pa.int64()),
            pa.array([-1, *sent], pa.int32()),
            pa.ListArray.from_arrays(pa.array([0, *[len(texts)] * rows], pa.int32()), texts),
            pa.array([pack_numbers(a), *[pack_numbers(pairs[shard == i], True) for i in sent]], pa.binary()),
            pa.array([pack_numbers(b), *[pack_numbers(held[shard == i]) for i in sent]], pa.binary()),
        ],
        names=["block", "shard", "texts", "first", "second"],
    )


def _numbered_pairs(table: pa.Table) -> pa.Table:
    """The hash of a shard's pairs, and the pairs in the order of their numbers."""
    keys = unpack_numbers(table["data"][0].as_py())
    numbers = PerfectHash.build(keys)
    slots = np.empty_like(keys)
    slots[numbers(keys)] = keys
    return pa.table(
        {"shard": table["shard"], "hash": pa.array([numbers.to_bytes()], pa.binary()), "slots": pa.array([pack_numbers(slots)], pa.binary())}
    )


def _dense_counts(pairs: pa.Table, known: pa.Table) -> pa.Table:
    """How many texts of some blocks hold each pair of a shard, by number."""
    if not len(pairs):
        return pairs.select(["shard", "part", "first"]).rename_columns(["shard", "part", "data"])
    numbers = PerfectHash.from_bytes(known["hash"][0].as_py())
    total = np.zeros(numbers.size, np.int64)
    for keys, held in zip(pairs["first"], pairs["second"]):
        total[numbers(unpack_numbers(keys.as_py()))] += unpack_numbers(held.as_py())
    return pa.table({"shard": pairs["shard"][:1], "part": pairs["part"][:1], "data": pa.array([pack_numbers(total)], pa.binary())})


def _look_up(pairs: pa.Table, known: pa.Table, width: int) -> pa.Table:
    """Each block's pairs with their counts, negative where an A id has a more frequent pair."""
    if not len(pairs):
        return pairs.select(["block", "first", "second"]).rename_columns(["block", "pairs", "counts"])
    numbers = PerfectHash.from_bytes(known["hash"][0].as_py())
    slots, counts = (unpack_numbers(known[name][0].as_py()) for name in ("slots", "data"))
    most = np.zeros(slots.max() // width + 1, np.int64)
    np.maximum.at(most, slots // width, counts)
    signed = np.where(counts == most[slots // width], counts, -counts)
    found = []
    for sent in pairs["first"]:
        keys = unpack_numbers(sent.as_py())
        at = numbers(keys)
        found.append(pack_numbers(np.where((at >= 0) & (slots[at] == keys), signed[at], 0)))
    return pa.table({"block": pairs["block"], "pairs": pairs["first"], "counts": pa.array(found, pa.binary())})


def align_tokens(df: DataFrame, key: str, text: str, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Per text, how its tokens of both tokenizers are linked, and how common these links are.

    ``byte_vocabulary`` and ``piece_model`` are the contents of the tokenizers' files. Returns
    ``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. A pair's count is
    the number of texts that hold it linked; ``count_sum`` adds the counts of all links, and
    ``n_best`` counts the links whose A id has no more frequent pair. Null and empty texts, and
    those that a tokenizer does not give back byte by byte, have no tokens: all zeros and an
    empty digest. Repeated rows count each; other columns are ignored.
    """
    spark = df.sparkSession
    kind = df.schema[key].dataType.simpleString()
    counts = "n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(byte_vocabulary, piece_model)
        block = TaskContext.get().partitionId() << 32
        for part in slices(batches, "text", BLOCK_BYTES):
            yield _encode_block(part, tools, block)
            block += 1

    folder = run_dir(spark, "token_pairs")
    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    rows.mapInArrow(
        encode, f"block long, shard int, texts array<struct<key: {kind}, {counts}>>, first binary, second binary"
    ).write.parquet(f"{folder}/blocks")
    written = spark.read.parquet(f"{folder}/blocks")
    blocks = written.where("shard < 0")
    parts = max(1, math.ceil(blocks.count() / PART_BLOCKS))
    pairs = written.where("shard >= 0").select(
        "block", "shard", F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part"), "first", "second"
    )

    distinct = combine_in_tree(
        pairs.select("shard", "part", F.col("first").alias("data")), parts, lambda found: _distinct(np.concatenate(found))
    )
    distinct.groupBy("shard").applyInArrow(_numbered_pairs, "shard int, hash binary, slots binary").write.parquet(f"{folder}/hashes")
    hashes = spark.read.parquet(f"{folder}/hashes")
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    grouped = pairs.groupBy("shard", "part")
    vectors = grouped.cogroup(hashes.withColumn("part", each_part).groupBy("shard", "part")).applyInArrow(
        _dense_counts, "shard int, part long, data binary"
    )
    hashes.join(combine_in_tree(vectors, parts, lambda found: np.sum(found, axis=0)), "shard").write.parquet(f"{folder}/counts")
    known = spark.read.parquet(f"{folder}/counts").withColumn("part", each_part)
    width = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    answers = grouped.cogroup(known.groupBy("shard", "part")).applyInArrow(
        lambda asked, table: _look_up(asked, table, width), "block long, pairs binary, counts binary"
    )

    def describe(block: pa.Table, answer: pa.Table) -> pa.Table:
        tools = _tokenizers(byte_vocabulary, piece_model)
        texts = block["texts"].combine_chunks().values
        names = [field.name for field in texts.type]
        columns = dict(zip(names, texts.flatten()))
        a, b = (unpack_numbers(block[name][0].as_py()) for name in ("first", "second"))
        aligned = Aligned(a, b, columns["n_a"].to_numpy(), tools.a_length, tools.b_length)
        best, total = np.zeros((2, len(texts)), np.int64)
        if len(answer):
            keys, counts = (
                np.concatenate([unpack_numbers(d) for d in answer[name].to_pylist()]) for name in ("pairs", "counts")
            )
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            for text, pair in aligned.links():
                count = counts[np.searchsorted(keys, pair)]
                start = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                best[text[start]] += np.add.reduceat((count > 0).astype(np.int64), start)
                total[text[start]] += np.add.reduceat(np.abs(count), start)
        digest = columns.pop("groups_sha256")
        return pa.table({**columns, "n_best": best, "count_sum": total, "groups_sha256": digest})

    out = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        describe,
        f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
    return out.withColumnRenamed("key", key)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the two tokenizers of TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json")) as f:
        byte_vocabulary = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    return align_tokens(documents(spark, data_dir), "doc_id", "text", byte_vocabulary, piece_model)
