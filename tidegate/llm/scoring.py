"""Scores of documents by a masked language model: pseudo-log-likelihood.

Every word is predicted from the two words on either side of it by a small network, and
a document's score is the sum of the log-probabilities of its words given the others. The
probability has two factors: the network gives the word's class, and the frequency of the
word within its class comes from its own count in the whole corpus. Frequent words are a
class each; the others share classes. The number of both grows with the vocabulary, and
the network picks a class in two steps, so that its work per word grows far more slowly.

Texts are written once as blocks of word numbers. Word counts are a table dealt to shards
by hash: each block sends its distinct words there and learns their counts in the corpus.

The network is trained on every document: after a start on ``START_DOCUMENTS`` of them,
each task continues over all its own texts, and the results are averaged by their number
of words. Only frequent words, sums per class and weights reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.arrays import flat_text, pack, slices, unpack
from tidegate.llm.tables import documents
from tidegate.llm.words import word_hashes
from tidegate.session import run_dir

#: Blocks of texts whose words are counted by one shard, on average.
SHARD_BLOCKS = 32
HIDDEN = 16
SIDES = (-2, -1, 1, 2)
BATCH = 4096
RATE = 0.5
#: Rows that a mean gradient is taken over at least, so that single words make small steps.
FEW = 32
#: Rows of one group that are multiplied at once.
TILE = 32
#: Smallest probability that is told from zero.
LEAST = np.finfo(np.float32).tiny
START_DOCUMENTS, START_PASSES = 200, 5
#: Weights that are averaged as one row.
PART = 1 << 16


@dataclass
class Classes:
    """``side * side`` classes: one for each frequent word, the rest shared by hash."""

    side: int
    words: np.ndarray  # hashes of the frequent words in order
    ranks: np.ndarray  # their classes
    sizes: np.ndarray  # occurrences of each class

    @staticmethod
    def shape(vocabulary: int) -> tuple[int, int, int]:
        """Side, number of frequent words and of shared classes for so many distinct words."""
        side = max(4, math.ceil(2 * vocabulary**0.25))
        shared = side * side // 4
        return side, side * side - shared, shared

    def of(self, words: np.ndarray) -> np.ndarray:
        shared = self.side * self.side // 4
        out = self.side * self.side - shared + (words % np.uint64(shared)).astype(np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            out = np.where(self.words[at] == words, self.ranks[at], out)
        return out


def _shares(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis but one."""
    scores -= scores.max(-2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(-2, keepdims=True)
    return scores


@dataclass
class Tiles:
    """Rows of a batch dealt to tiles of ``TILE`` places, each with rows of one group."""

    place: np.ndarray  # of each row
    group: np.ndarray  # of each tile
    rows: np.ndarray  # by group

    @classmethod
    def of(cls, group: np.ndarray, groups: int) -> Tiles:
        rows = np.bincount(group, minlength=groups)
        tiles = -(-rows // TILE)
        shift = (np.cumsum(tiles) - tiles) * TILE - (np.cumsum(rows) - rows)
        order = np.argsort(group, kind="stable")
        place = np.empty(len(group), np.int64)
        place[order] = np.arange(len(group)) + shift[group[order]]
        return cls(place, np.repeat(np.arange(groups), tiles), rows)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """``values`` of the rows as tile, place, column; zeros where no row is."""
        out = np.zeros((len(self.group) * TILE, values.shape[1]), np.float32)
        out[self.place] = values
        return out.reshape(len(self.group), TILE, -1)


@dataclass
class Network:
    """Class embeddings per side, and the layers from their sum to a class.

    Class ``c`` is member ``c // side`` of group ``c % side``; the group is predicted
    first, then the member.
    """

    sides: np.ndarray  # side, class (one more for "no word"), hidden
    groups: np.ndarray  # group, hidden + 1 (constant)
    members: np.ndarray  # group, member, hidden + 1 (constant)

    @classmethod
    def new(cls, sizes: np.ndarray) -> Network:
        """Random embeddings; without context, classes are as likely as they are frequent."""
        side = math.isqrt(len(sizes))
        random = np.random.default_rng(7)
        sides = random.normal(0, 0.3, (len(SIDES), len(sizes) + 1, HIDDEN)).astype(np.float32)
        groups = np.zeros((side, HIDDEN + 1), np.float32)
        members = np.zeros((side, side, HIDDEN + 1), np.float32)
        by_group = np.maximum(sizes, 0.1).reshape(side, side).T
        groups[:, HIDDEN] = np.log(by_group.sum(1) / by_group.sum())
        members[:, :, HIDDEN] = np.log(by_group / by_group.sum(1, keepdims=True))
        return cls(sides, groups, members)

    @classmethod
    def of(cls, flat: np.ndarray, side: int) -> Network:
        a = len(SIDES) * (side * side + 1) * HIDDEN
        b = a + side * (HIDDEN + 1)
        return cls(
            flat[:a].reshape(len(SIDES), side * side + 1, HIDDEN),
            flat[a:b].reshape(side, HIDDEN + 1),
            flat[b:].reshape(side, side, HIDDEN + 1),
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([self.sides.ravel(), self.groups.ravel(), self.members.ravel()])

    def hidden(self, around: np.ndarray) -> np.ndarray:
        out = np.ones((len(around), HIDDEN + 1), np.float32)
        total = self.sides[0].take(around[:, 0], 0)
        for k in range(1, len(SIDES)):
            total += self.sides[k].take(around[:, k], 0)
        np.tanh(total, out=out[:, :HIDDEN])
        return out

    def likelihood(self, around: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log-probability of each class between the classes around it."""
        side, out = len(self.groups), np.empty(len(classes))
        for i in range(0, len(classes), BATCH):
            own = classes[i : i + BATCH]
            hidden, tiles = self.hidden(around[i : i + BATCH]), Tiles.of(own % side, side)
            group = _shares(self.groups @ hidden.T)[own % side, np.arange(len(own))]
            member = _shares(self.members[tiles.group] @ tiles.spread(hidden).transpose(0, 2, 1))
            member = member[tiles.place // TILE, own // side, tiles.place % TILE]
            out[i : i + BATCH] = np.log(np.maximum(group, LEAST)) + np.log(np.maximum(member, LEAST))
        return out

    def learn(self, around: np.ndarray, classes: np.ndarray) -> None:
        """One gradient step per ``BATCH`` words."""
        side = len(self.groups)
        for i in range(0, len(classes), BATCH):
            context, own = around[i : i + BATCH], classes[i : i + BATCH]
            hidden, tiles = self.hidden(context), Tiles.of(own % side, side)
            error = _shares(self.groups @ hidden.T)
            error[own % side, np.arange(len(own))] -= 1
            back = error.T @ self.groups[:, :HIDDEN]
            self.groups -= error @ hidden * np.float32(RATE / max(len(own), BATCH // 8))

            weights, spread = self.members[tiles.group], tiles.spread(hidden)
            error = _shares(weights @ spread.transpose(0, 2, 1))
            error[tiles.place // TILE, own // side, tiles.place % TILE] -= 1
            back += (error.transpose(0, 2, 1) @ weights).reshape(-1, HIDDEN + 1)[tiles.place, :HIDDEN]
            used = np.flatnonzero(tiles.rows)
            step = np.add.reduceat(error @ spread, np.searchsorted(tiles.group, used), axis=0)
            self.members[used] -= step * (RATE / np.maximum(tiles.rows[used], FEW)).astype(np.float32)[:, None, None]

            back *= RATE * (1 - hidden[:, :HIDDEN] ** 2)
            for k in range(len(SIDES)):
                near = context[:, k]
                step = back / np.maximum(np.bincount(near), FEW).astype(np.float32)[near, None]
                at = near[:, None] * HIDDEN + np.arange(HIDDEN)
                np.subtract.at(self.sides[k].reshape(-1), at.ravel(), step.ravel())


def contexts(classes: np.ndarray, first: np.ndarray, none: int) -> np.ndarray:
    """Classes around every word; ``none`` where its text has no word."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(classes))
    columns = []
    for side in SIDES:
        near = np.clip(at + side, 0, max(len(classes) - 1, 0))
        inside = (near == at + side) & (text[near] == text)
        columns.append(np.where(inside, classes[near], none))
    return np.stack(columns, 1)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        hashes, first = word_hashes(*flat_text(part.column(1)))
        words, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        keys = pa.array([0, len(part)], pa.int32())
        packed = [first.astype(np.int64), words, counts.astype(np.int64), index.astype(np.int32)]
        yield pa.record_batch(
            [pa.ListArray.from_arrays(keys, part.column(0)), *[pa.array([pack(p)], pa.binary()) for p in packed]],
            names=["keys", "first", "words", "counts", "index"],
        )


def _count(table: pa.Table) -> pa.Table:
    """The words of one shard with their counts, and the counts each block asked for."""
    asked = [unpack(w, np.uint64) for w in table["words"].to_pylist()]
    counts = np.concatenate([unpack(c, np.int64) for c in table["counts"].to_pylist()])
    words, index = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(index, counts).astype(np.int64)
    told = np.split(totals[index], np.cumsum([len(w) for w in asked])[:-1])
    shard = table["shard"].to_pylist()
    return pa.table(
        {
            "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
            "shard": pa.array([*shard, shard[0]], pa.int64()),
            "distinct": pa.array([0] * len(told) + [len(words)], pa.int64()),
            "words": pa.array([None] * len(told) + [pack(words)], pa.binary()),
            "counts": pa.array([pack(t) for t in [*told, totals]], pa.binary()),
        }
    )


def count_words(blocks: DataFrame, folder: str) -> DataFrame:
    """Counts over the corpus, by shard: for each block's words, and (null block) for all."""
    shards = max(1, math.ceil(blocks.count() / SHARD_BLOCKS))
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpack(row["words"], np.uint64), unpack(row["counts"], np.int64)
                cuts = np.searchsorted(words, edges)
                parts = zip(range(shards), np.split(words, cuts), np.split(counts, cuts))
                out = [(row["block"], s, pack(w), pack(c)) for s, w, c in parts if len(w)]
                if out:
                    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
                    yield pa.record_batch(columns, names=["block", "shard", "words", "counts"])

    asked = blocks.select("block", "words", "counts").mapInArrow(
        ask, "block long, shard long, words binary, counts binary"
    )
    columns = "block long, shard long, distinct long, words binary, counts binary"
    asked.groupBy("shard").applyInArrow(_count, columns).write.parquet(f"{folder}/counts")
    return blocks.sparkSession.read.parquet(f"{folder}/counts")


def word_classes(counted: DataFrame) -> Classes:
    """Classes for the words of ``count_words``."""
    table = counted.where("block is null").select("distinct", "words", "counts")
    side, own, shared = Classes.shape(table.agg(F.sum("distinct")).first()[0] or 0)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The most frequent words of each shard, and (null word) sums by shared class."""
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = unpack(row["words"], np.uint64), unpack(row["counts"], np.int64)
                top = np.argsort(-counts, kind="stable")[:own]
                sums = np.bincount((words % np.uint64(shared)).astype(np.int64), counts, shared).astype(np.int64)
                word = pa.array([*words[top].view(np.int64).tolist(), *[None] * shared], pa.int64())
                at = np.r_[np.zeros(len(top), np.int64), np.arange(shared)]
                yield pa.record_batch([word, pa.array(at), pa.array(np.r_[counts[top], sums])], names=["word", "at", "n"])

    found = table.mapInArrow(frequent, "word long, at long, n long")
    top = found.where("word is not null").orderBy(F.desc("n"), "word").limit(own).select("word", "n").collect()
    words = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    sizes = np.zeros(side * side)
    sizes[: len(top)] = [r["n"] for r in top]
    for at, n in found.where("word is null").groupBy("at").agg(F.sum("n")).collect():
        sizes[own + at] = n
    np.subtract.at(sizes, own + (words % np.uint64(shared)).astype(np.int64), sizes[: len(top)])
    order = np.argsort(words)
    return Classes(side, words[order], order, sizes)


def _block_classes(row: dict, classes: Classes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of every word of a block, the classes around it, and the words before each text."""
    own = classes.of(unpack(row["words"], np.uint64))[unpack(row["index"], np.int32)]
    first = unpack(row["first"], np.int64)
    return own, contexts(own, first, len(classes.sizes)), first


def train(texts: DataFrame, blocks: DataFrame, classes: Classes) -> Network:
    """A network trained on all ``blocks``, after a start on some ``texts`` (``key``, ``text``)."""
    network = Network.new(classes.sizes)
    start = texts.where("text is not null").orderBy(F.xxhash64("key"), "key").select("text").limit(START_DOCUMENTS)
    words, first = word_hashes(*flat_text(pa.array([r[0] for r in start.collect()], pa.string())))
    own = classes.of(words)
    around = contexts(own, first, len(classes.sizes))
    for _ in range(START_PASSES):
        network.learn(around, own)
    begin = network.flat()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, seen = Network.of(begin.copy(), classes.side), 0
        for batch in batches:
            for i in range(len(batch)):
                own, around, _ = _block_classes(batch.slice(i, 1).to_pylist()[0], classes)
                mine.learn(around, own)
                seen += len(own)
        flat = mine.flat()
        for part, at in enumerate(range(0, len(flat) if seen else 0, PART)):
            row = [[part], [seen], [flat[at : at + PART].tobytes()]]
            yield pa.record_batch([pa.array(v) for v in row], names=["part", "seen", "weights"])

    def average(table: pa.Table) -> pa.Table:
        seen = np.array(table["seen"].to_pylist(), float)
        total = sum(n * np.frombuffer(w, np.float32) for n, w in zip(seen, table["weights"].to_pylist()))
        mean = (total / seen.sum()).astype(np.float32)
        return pa.table({"part": table["part"][:1], "weights": [mean.tobytes()]})

    trained = blocks.select("first", "words", "index").mapInArrow(run, "part long, seen long, weights binary")
    parts = trained.groupBy("part").applyInArrow(average, "part long, weights binary").collect()
    if not parts:
        return network
    flat = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(parts)])
    return Network.of(flat, classes.side)


def score_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Pseudo-log-likelihood of every row: ``key, n_words, log_likelihood, per_word``.

    The model is trained on ``df`` itself. Null texts and texts without words have no
    words, a sum of 0 and a null mean. Repeated rows are scored alike and count each in
    training. Other columns are ignored.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "scoring")
    kind = df.schema[key].dataType.simpleString()
    texts = df.select(df[key].alias("key"), df[text].alias("text"))
    written = texts.mapInArrow(
        _to_blocks, f"keys array<{kind}>, first binary, words binary, counts binary, index binary"
    )
    written.withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    counted = count_words(blocks, folder)
    classes = word_classes(counted)
    network = train(texts, blocks, classes)

    def score(left: pa.Table, told: pa.Table) -> pa.Table:
        row = left.select(["first", "words", "index"]).to_pylist()[0]
        own, around, first = _block_classes(row, classes)
        given = network.likelihood(around, own)
        # Shards hold ranges of hashes, so their answers in turn are in the order of the words.
        answers = sorted(zip(told["shard"].to_pylist(), told["counts"].to_pylist()))
        if answers:
            counts = np.concatenate([unpack(c, np.int64) for _, c in answers])
            given += np.log(counts[unpack(row["index"], np.int32)] / classes.sizes[own])
        total = np.r_[0, np.cumsum(given)]
        number = np.diff(first)
        score = np.where(number > 0, total[first[1:]] - total[first[:-1]], 0.0)
        mean = pa.array(score / np.maximum(number, 1), mask=number == 0)
        keys = left["keys"].combine_chunks().flatten()
        return pa.table([keys, pa.array(number), pa.array(score), mean], names=["key", "n_words", "log_likelihood", "per_word"])

    answers = counted.where("block is not null").select("block", "shard", "counts")
    out = (
        blocks.select("block", "keys", "first", "words", "index")
        .groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(score, f"key {kind}, n_words long, log_likelihood double, per_word double")
    )
    return out.withColumnRenamed("key", key)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model trained on them."""
    return score_texts(documents(spark, data_dir), "doc_id", "text")
