"""Mixing sources to target weights, on small rows built here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tidegate.llm import mixing


def rows(spark, sizes):
    """(key, source, size) with columns whose names the operator also uses."""
    data = [(k, s, n, "x", 1.0) for k, s, n in sizes]
    return spark.createDataFrame(data, "doc_id long, source string, words int, draw string, target double")


def shared(sizes, weights, share, passes):
    """Targets by the plain rule: share out, cut what is above the limit, and again."""
    of = defaultdict(int)
    for _, source, n in sizes:
        of[source] += n or 0
    names = sorted(of, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(of.values()), set(names), {}
    while True:
        total = sum(weight[s] for s in open_)
        above = [s for s in open_ if left * weight[s] / total > passes * of[s]]
        if not above:
            return of, target | {s: left * weight[s] / total for s in open_}
        for s in above:
            target[s] = passes * of[s]
            left -= target[s]
            open_.remove(s)


def test_every_source_gets_its_budget(spark):
    rng = random.Random(2)
    sizes = [(i, rng.choice(["a", "b", "b", "b", "é", "Z", None]), rng.choice([0, 1, 7, 400])) for i in range(900)]
    sizes += [(None, "b", 5)] * 40 + [(7, "a", None), (8, "a", 3), (8, "a", 3)]
    of, target = shared(sizes, mixing.WEIGHTS, mixing.SHARE, mixing.PASSES)
    out = mixing.mix_sources(rows(spark, sizes), "doc_id", "source", "words").collect()
    assert len(out) == len(sizes)
    taken = defaultdict(int)
    for r in out:
        assert r.source_size == of[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.5 + 1e-6 for s in of)
    # At most one text of a source is taken in part.
    for s in of:
        steps = {(r.taken // r["size"]) for r in out if r.source == s and r["size"] and r.taken % r["size"] == 0}
        partly = [r for r in out if r.source == s and r["size"] and r.taken % r["size"]]
        assert len(partly) <= 1 and max(steps, default=0) - min(steps, default=0) <= 1
    again = mixing.mix_sources(rows(spark, sizes[::-1]), "doc_id", "source", "words")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, out))
    other = mixing.mix_sources(rows(spark, sizes), "doc_id", "source", "words", seed=1)
    assert sorted(map(repr, other.collect())) != sorted(map(repr, out))


def test_given_weights_and_more_passes(spark):
    sizes = [(i, "ab"[i % 2], 10) for i in range(100)] + [(200, "c", 10)]
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight int")
    out = mixing.mix_sources(rows(spark, sizes), "doc_id", "source", "words", weights, share=4, passes=9).collect()
    taken = defaultdict(int)
    for r in out:
        taken[r.source] += r.taken
    assert taken == {"a": 3030, "b": 1010, "c": 0}


def test_empty_tables_and_texts_without_words(spark):
    assert mixing.mix_sources(rows(spark, []), "doc_id", "source", "words").count() == 0
    out = mixing.mix_sources(rows(spark, [(1, "a", 0), (None, None, None)]), "doc_id", "source", "words").collect()
    assert [(r.target, r.taken) for r in out] == [(0.0, 0)] * 2
    texts = spark.createDataFrame([("a  b\tc",), ("x y\x1fz",), ("",), (None,), (" \n",)], "t string")
    assert [r[0] for r in texts.select(mixing.count_words(texts.t)).collect()] == [3, 1, 0, 0, 0]
