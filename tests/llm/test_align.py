"""Linked tokens of two tokenizers against a plain count, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidegate.llm import align, trees
from tidegate.llm.perfect import PerfectHash

FOLDER = os.environ["TOKENIZER_DIR"]


def test_every_key_gets_its_own_number():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1000, 70_000):
        keys = np.unique(rng.integers(0, 1 << 40, size))
        numbers = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
        assert numbers.size == len(keys)
        assert sorted(numbers(keys).tolist()) == list(range(len(keys)))


def aligned(texts):
    """The result by single tokens and dictionaries."""
    a_tool = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_tool.encode_special_tokens = True
    b_tool = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = {}, 256
    for byte in range(256):
        letters[chr(byte) if byte in plain else chr(spare)] = byte
        spare += byte not in plain
    a_bytes = lambda i: bytes(letters[c] for c in a_tool.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i) else b_tool.id_to_piece(i).replace("▁", " ").encode()
    docs, held = [], Counter()
    for text in texts:
        a = a_tool.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tool.encode(text) if text else []
        if any(b"".join(map(of, ids)) != (" " + text).encode() for ids, of in ((a, a_bytes), (b, b_bytes)) if text):
            a, b = [], []
        groups, end_a, end_b, b_left = [([], [])], 0, 0, list(b)
        for i in a:
            groups[-1][0].append(i)
            end_a += len(a_bytes(i))
            while end_b < end_a:
                groups[-1][1].append(b_left[0])
                end_b += len(b_bytes(b_left.pop(0)))
            if end_a == end_b:
                groups.append(([], []))
        links = [(i, j) for g in groups for i in g[0] for j in g[1]]
        held.update(set(links))
        docs.append((a, b, groups[:-1], links))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    for a, b, groups, links in docs:
        digest = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (
            len(a), len(b), len(groups), len(links), sum(held[x] == most[x[0]] for x in links),
            sum(held[x] for x in links), hashlib.sha256(digest.encode()).hexdigest() if a else "",
        )


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as f, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as g:
        return f.read(), g.read()


def test_links_are_counted_over_all_texts(spark, files, monkeypatch):
    rng = random.Random(3)
    words = "the cat sat on antidisestablishmentarianism Straße naïve 12345 x=y(); ¿qué? 日本語 🙂 <s> <|endoftext|> <0x41>".split()
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "", "\n", ", "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "▁", "a▁b", "x" * 3000, " " * 500, "ab" * 900 + " \t\x00\x7f", texts[0], texts[0]]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_a int")
    want = {i: row for i, row in enumerate(aligned(texts))}
    got = align.align_tokens(df, "doc_id", "text", *files).collect()
    assert len(got) == len(texts) and {r[0]: tuple(r)[1:] for r in got} == want
    # Many small blocks, whose counts are added up in a tree, and links spelled out in small lots.
    monkeypatch.setattr(align, "PART_BLOCKS", 1)
    monkeypatch.setattr(trees, "FAN_IN", 2)
    again = align.align_tokens(df.repartition(7), "doc_id", "text", *files).collect()
    assert {r[0]: tuple(r)[1:] for r in again} == want


def test_very_long_white_space_is_encoded(files):
    tools = align.Tokenizers(*files)
    text = "a" + "\n" * 400_000 + "b"
    a, b, *_ = tools.encode([text])
    assert b"".join(tools.a_bytes[i] for i in a) == b"".join(tools.b_bytes[i] for i in b) == (" " + text).encode()
    short = "a" + "\n" * 40 + "b  <|endoftext|>"
    assert tools.a.patient.encode(short, add_special_tokens=False).ids == tools.a.encode(short)


def test_links_in_small_lots(monkeypatch, files):
    tools = align.Tokenizers(*files)
    a, b, n_a, _ = tools.encode(["x" * 500 + " and words, more words", None, "a\nb  c"])
    whole = align.Aligned(a, b, n_a, tools.a_length, tools.b_length)
    expected = [x.tolist() for x in whole.pairs()]
    monkeypatch.setattr(align, "LINKS", 3)
    assert [x.tolist() for x in whole.pairs()] == expected


def test_empty_tables_and_rows_without_a_key(spark, files):
    df = spark.createDataFrame([(None, "one two"), (None, None), (3, "one two"), (3, "one two")], "doc_id long, text string")
    assert align.align_tokens(df.limit(0), "doc_id", "text", *files).count() == 0
    assert align.align_tokens(df.where("text is null"), "doc_id", "text", *files).first().n_a == 0
    sums = [r.count_sum for r in align.align_tokens(df, "doc_id", "text", *files).collect()]
    assert sorted(sums) == [0, 6, 6, 6]
