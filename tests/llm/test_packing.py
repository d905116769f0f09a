"""Packing into sequences: the tightest compatible bin, and whole texts back from the pieces."""

from __future__ import annotations

import random

from tidegate.llm import packing
from tidegate.llm.tokens import ByteTokenizer


def test_each_text_goes_to_the_tightest_bin_that_may_hold_it():
    rng = random.Random(4)
    quota = {"big": 3}
    packer = packing.Packer(100, quota)
    bins: list[list[tuple]] = []
    for _ in range(3000):
        size, source, cluster = rng.randint(0, 60), rng.choice(["big", "big", "a", "b", "c", None]), rng.choice([None, 1, 2, 3, 4])
        fits = [
            (100 - sum(s for s, *_ in texts), name) for name, texts in enumerate(bins)
            if sum(s for s, *_ in texts) + size <= 100 and sum(s for s, *_ in texts) < 100
            and sum(t[1] == source for t in texts) < quota.get(source, 1)
            and (cluster is None or all(t[2] != cluster for t in texts))
        ]
        room, want = min(fits, default=(100, len(bins)))
        if want == len(bins):
            bins.append([])
        assert packer.place(size, source, cluster) == (want, 100 - room)
        bins[want].append((size, source, cluster))


def test_pieces_give_back_every_text_and_never_overlap(spark):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdé ", k=5)) for _ in range(rng.randint(0, 90))) for _ in range(120)]
    texts += [None, "", "x" * 4000, texts[0], "\n" * 60]
    rows = [(i, 7, t, f"s{i % 4}", "tokens") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "row long, doc_id long, text string, source string, part string")
    vocabulary = packing.byte_vocabulary()
    out = packing.write_sequences(df, "row", vocabulary, length=64).collect()
    spelled = ByteTokenizer(vocabulary).spelled
    for i, text in enumerate(texts):
        own = sorted((r for r in out if r.row == i), key=lambda r: r.part)
        assert b"".join(spelled[t] for r in own for t in r.tokens).decode() == (text or "")
        assert own and all(len(r.tokens) == r.n_tokens for r in own)
    taken = [(r.pack, r.bin, at) for r in out for at in range(r.bin_offset, r.bin_offset + r.n_tokens)]
    assert len(taken) == len(set(taken)) and all(at < 64 for *_, at in taken)
    assert packing.write_sequences(df.limit(0), "row", vocabulary).count() == 0
