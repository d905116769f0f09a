"""Runs of repeated words against a search over all periods, on texts made up here."""

from __future__ import annotations

import hashlib
import random

from tidegate.llm import periods


def runs_of(words, least):
    """Every period, every stretch that it holds for; only smallest periods stay."""
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.add((i, j + q - i, q))
            i = j + 1
    smallest = {}
    for start, length, q in sorted(found, key=lambda r: r[2]):
        smallest.setdefault((start, length), q)
    return sorted(((s, n, q) for (s, n), q in smallest.items()), key=lambda r: (r[0], r[2]))


def some_texts(count, letters="abc"):
    rng = random.Random(7)
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 7)):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 9))] * rng.randint(1, 5)
            if rng.random() < 0.4:
                words += words[rng.randrange(len(words)) :]
        yield words[:150]


def test_all_runs_are_found():
    for least in (2, 5, 12):
        texts = list(some_texts(700))
        numbers, bounds = periods._numbered([[w.encode() for w in t] for t in texts])
        start, length, period = (x.tolist() for x in periods.find_runs(numbers, least))
        got = [[] for _ in texts]
        for s, n, q in zip(start, length, period):
            at = max(i for i, b in enumerate(bounds[:-1]) if b <= s)
            got[at].append((s - bounds[at], n, q))
        assert got == [runs_of(t, least) for t in texts]


def test_texts_keep_one_period_of_each_run(spark):
    texts = [" ".join(t) for t in some_texts(200)]
    texts += [None, "", "\n ", "a", "a " * 40_000, "\t".join("é ß é".split() * 9), "x" * 50_000, "a b " * 12]
    rows = [(i, t, "x", 3) for i, t in enumerate(texts)] + [(None, "b " * 12, "y", 1), (5, "c", "z", 1), (5, "c", "z", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    want = []
    for key, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_of(words, 12) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        milli = 1000 * top[1] // top[2] if runs else None
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        want.append((key, len(runs), *top, milli, sha(listed), sha(left)))
    got = [tuple(r) for r in periods.run_digests(df, "doc_id", "text").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert periods.run_digests(df.limit(0), "doc_id", "text").count() == 0
