"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Each distinct word is merged with a segment tree over the ranks of its adjacent
pairs. A leaf holds ``rank * width + position`` of the pair that starts there, so
the root is the leftmost of the lowest-ranked merges. Applying it changes three
leaves, which are carried up in logarithmically many steps, until no pair can be
merged. The trees of many words are rows of one array and advance together.

Words recur, so each Python worker keeps the codes of words it has met, up to a
fixed number; a word is looked up or encoded, never skipped.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.arrays import slices
from tidegate.llm.tables import documents

# White space of the Unicode standard; str.split() also splits at four separators.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# Contractions, runs of letters, single digits, runs of anything else.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_NONE = np.int64(1) << 62
KNOWN_WORDS = 400_000
TREE_CELLS = 1 << 20
FEW_WORDS = 8


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Merges and tokens of a vocabulary file with word ends (lower-cased text)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = _byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + end] for c in letters])
        left, right, merged = (
            np.array(x, np.int64)
            for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in model["merges"]))
        )
        keys = left << 32 | right
        # Of a merge listed twice, the later rank counts.
        order = np.lexsort((-np.arange(len(keys)), keys))
        order = order[np.r_[True, np.diff(keys[order]) != 0]]
        self.pairs, self.ranks, self.merged = keys[order], order, merged
        self.rules = {(int(k >> 32), int(k & 0xFFFFFFFF)): int(r) for k, r in zip(keys[order], order)}
        special = [regex.escape(s) for s in self.special]
        self.cut = regex.compile(f"({'|'.join(special)})") if special else None
        self.known: dict[str, bytes] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int):
        """Tree leaves of the pairs (left, right); ``right`` is -1 past the word's end."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        hit = (self.pairs[found] == keys) & (right >= 0) & (left >= 0)
        return np.where(hit, self.ranks[found] * width + at, _NONE)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Codes of words of at most ``width`` bytes (a power of two), as uint32 bytes."""
        n, rows = len(words), np.arange(len(words))
        sizes = np.fromiter(map(len, words), np.int64, n)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :width] = self.inner[raw.reshape(n, width)]
        symbols[np.arange(width + 1) >= sizes[:, None]] = -1
        symbols[rows, sizes - 1] = self.last[raw.reshape(n, width)[rows, sizes - 1]]
        # Neighbours of each live symbol; column ``width`` stands for "none".
        after = np.minimum(np.arange(1, width + 2), width)[None].repeat(n, 0)
        before = np.r_[width, np.arange(width)][None].repeat(n, 0)
        tree = np.full((n, 2 * width), _NONE)
        at = np.arange(width)
        tree[:, width:] = self._leaves(symbols[:, :-1], symbols[:, 1:], at, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(n, -1, 2).min(2)
            level //= 2
        live = rows[tree[:, 1] < _NONE]
        while len(live):
            rank, pos = np.divmod(tree[live, 1], width)
            gone = after[live, pos]
            right, left = after[live, gone], before[live, pos]
            symbols[live, pos] = self.merged[rank]
            symbols[live, gone] = -1
            after[live, pos] = right
            before[live, right] = pos
            new = symbols[live, pos]
            tree[live, width + gone] = _NONE
            tree[live, width + pos] = self._leaves(new, symbols[live, right], pos, width)
            has = np.flatnonzero(left < width)
            held, prior = live[has], left[has]
            tree[held, width + prior] = self._leaves(symbols[held, prior], new[has], prior, width)
            for who, leaf in ((live, gone), (live, pos), (held, prior)):
                node = (width + leaf) >> 1
                while width > 1 and node[0:1].any():
                    tree[who, node] = np.minimum(tree[who, 2 * node], tree[who, 2 * node + 1])
                    node = node >> 1
            live = live[tree[live, 1] < _NONE]
        kept = symbols[:, :width] >= 0
        flat = symbols[:, :width][kept].astype("<u4").tobytes()
        ends = np.r_[0, np.cumsum(kept.sum(1))] * 4
        return [flat[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def merge_one(self, word: bytes, width: int) -> bytes:
        """``merge`` for a single word, in plain integers: faster when words are few."""
        symbols = [*self.inner[np.frombuffer(word, np.uint8)].tolist(), *[-1] * (width + 1 - len(word))]
        symbols[len(word) - 1] = int(self.last[word[-1]])
        after, before = [*range(1, width + 1), width], [width, *range(width)]
        first = np.array(symbols)
        tree = [int(_NONE)] * width + self._leaves(
            first[:-1], first[1:], np.arange(width), width
        ).tolist()
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        rules = self.rules
        while tree[1] < _NONE:
            rank, pos = divmod(tree[1], width)
            gone = after[pos]
            right, left = after[gone], before[pos]
            symbols[pos], symbols[gone] = int(self.merged[rank]), -1
            after[pos], before[right] = right, pos
            changed = [(gone, None), (pos, rules.get((symbols[pos], symbols[right])))]
            if left < width:
                changed.append((left, rules.get((symbols[left], symbols[pos]))))
            for leaf, found in changed:
                node = width + leaf
                tree[node] = int(_NONE) if found is None else found * width + leaf
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words not met before and remember their codes."""
        parts = {
            w: [w] if w.isalpha() else _PARTS.findall(w) for w in words
        }
        by_width: dict[int, list[str]] = {}
        for part in {p for found in parts.values() for p in found}:
            size = max(2, len(part.encode()))
            by_width.setdefault(1 << (size - 1).bit_length(), []).append(part)
        codes: dict[str, bytes] = {}
        for width, group in by_width.items():
            if len(group) <= FEW_WORDS:
                codes.update((p, self.merge_one(p.encode(), width)) for p in group)
                continue
            step = max(1, TREE_CELLS // width)
            for i in range(0, len(group), step):
                some = group[i : i + step]
                codes.update(zip(some, self.merge([p.encode() for p in some], width)))
        for w, found in parts.items():
            self.known[w] = b"".join([codes[p] for p in found])

    def words(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        # Letters are lowered one by one: no final form of sigma.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if _SEPARATORS.search(text):
            return [w for w in _SPACE.split(text) if w]
        return text.split()

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut: list[list] = []
        for text in texts:
            pieces = self.cut.split(text) if self.cut and "<|" in text else [text]
            cut.append([self.special.get(p) if p in self.special else self.words(p) for p in pieces])
        plain = [words for pieces in cut for words in pieces if isinstance(words, list)]
        new = set().union(*plain) - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set().union(*plain)
        if new:
            self.learn(new)
        code = self.known.__getitem__
        return [
            b"".join(
                b"".join(map(code, p)) if isinstance(p, list) else p.to_bytes(4, "little")
                for p in pieces
            )
            for pieces in cut
        ]

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids joined by blanks, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def encode_texts(df: DataFrame, key: str, text: str, vocabulary: str) -> DataFrame:
    """Token ids and decoded text per row: ``key, ids, decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``vocabulary`` is the
    content of a vocabulary file. Null and empty texts have no tokens; repeated rows
    are encoded each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary(vocabulary)
        for part in slices(batches, "text"):
            ids = vocab.encode_batch([t or "" for t in part.column(1).to_pylist()])
            decoded = [vocab.decode(i) for i in ids]
            yield pa.record_batch(
                [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                names=["key", "ids", "decoded"],
            )

    rows = df.select(df[key].alias("key"), df[text].alias("text"))
    kind = df.schema[key].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, ids binary, decoded string")
    return out.withColumnRenamed("key", key)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word vocabulary of TOKENIZER_DIR.

    Per document: ``doc_id``, ``n_tokens`` and SHA-256 of the ids and of the decoded
    text. The digests are taken beside the encoder, so no token leaves its task.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        vocabulary = f.read()
    return encode_digests(documents(spark, data_dir), "doc_id", "text", vocabulary)


def encode_digests(df: DataFrame, key: str, text: str, vocabulary: str) -> DataFrame:
    """``encode_texts`` reduced to ``key, n_tokens, ids_sha256, decoded_sha256``."""
    coded = encode_texts(df, key, text, vocabulary)
    return coded.select(
        key,
        F.floor(F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
