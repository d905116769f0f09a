"""Text operators against brute force on small rows built here (all texts are made up)."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidegate.llm import abuse, bpe, exact, lines, near, packing, quality, repeats, scoring, urls, winnow
from tidegate.llm.components import components
from tidegate.llm.arrays import flat_text, pack, unpack
from tidegate.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, key string, n string, size int, source string, lang string"


def table(spark, rows):
    """Documents with extra columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", None, 1, f"s{(i or 0) % 3}", None) for i, t in rows], SCHEMA)


def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(40))
    out = []
    for i in range(60):
        body = [word() for _ in range(rng.randint(0, 120))]
        if i % 4 == 0:
            body[len(body) // 2 : len(body) // 2] = passage.split()
        out.append((i, " ".join(body)))
    for i in range(60, 90):
        changed = out[i % 7 * 4][1].split()
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(len(changed))] = word()
        out.append((i, " ".join(changed)))
    odd = [None, "", "  \n", "one", "ONE", "one two three four five", "É Straße", "É STRASSE", "x" * 30_000, "ab" * 60]
    return out + list(enumerate(odd, 100))


EMPTY_CASES = [
    lambda df: near.near_groups(df, "doc_id", "text"),
    lambda df: exact.exact_groups(df, "doc_id", "text"),
    lambda df: repeats.cut_repeats(df, "doc_id", "text"),
    lambda df: winnow.edit_fingerprints(df, "doc_id", "text", 2),
    lambda df: scoring.score_texts(df, "doc_id", "text"),
    lambda df: packing.pack_documents(df, "doc_id", "size", "source", "doc_id"),
    lambda df: quality.score_quality(
        df, "doc_id", "text", "source", "lang", df.select("doc_id", F.lit(1), F.lit(0)).toDF("key", "good", "toxic")
    ),
]


@pytest.mark.parametrize("job", EMPTY_CASES)
def test_empty_tables_and_null_or_repeated_rows(spark, job):
    assert job(table(spark, [])).count() == 0
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (2, None)]
    assert job(table(spark, rows)).count() == 5


def test_equal_texts_form_groups(spark):
    rows = texts() + [(200, "One two THREE four five")]
    fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(fold(t), []).append(i)
    want = {
        i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }
    got = {r[0]: tuple(r)[1:] for r in exact.exact_groups(table(spark, rows), "doc_id", "text").collect()}
    assert got == want


def test_chunks_that_share_a_hash_are_found(spark):
    chunks = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")], "h long, chunk string")
    assert [r.h for r in exact.ambiguous_hashes(chunks).collect()] == [1]


def test_no_chunk_is_longer_than_the_limit(spark):
    texts = ["x" * 100_000, "x" * 1000 + ".", "Sentence. " * 5000, "é\n" + "y" * 9000 + "\n", "", "ab."]
    cut = F.regexp_extract_all("text", F.lit(exact.CHUNK), F.lit(0))
    for text, chunks in table(spark, list(enumerate(texts))).select("text", cut).collect():
        assert "".join(chunks) == text and all(len(c) <= exact.MAX_CHUNK for c in chunks)


def test_near_groups_match_brute_force(spark, monkeypatch):
    rows = texts()
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    want = {i: (len(s), part[i], part[i] == i) for i, s in sets.items()}
    got = near.near_groups(table(spark, rows), "doc_id", "text").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want
    # A family of many parts is compared part against part, with the same result.
    monkeypatch.setattr(near, "FAMILY", 3)
    # And one of more than two members is first cut by rare shingles.
    monkeypatch.setattr(near, "CLOSE", 2)
    got = near.near_groups(table(spark, rows), "doc_id", "text").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_suffix_order():
    rng = np.random.default_rng(0)
    for size in range(60):
        data = rng.integers(0, 3, size).astype(np.uint8)
        assert suffix_array(data).tolist() == sorted(range(size), key=lambda i: data[i:].tobytes())


def test_repeated_passages_are_cut(spark, monkeypatch):
    rows = [(i, (t or "").encode()) for i, t in texts()]
    first = {}
    for i, t in rows:
        for j in range(len(t) - 49):
            first.setdefault(t[j : j + 50], i)
    want = {}
    for i, t in rows:
        gone = bytearray(len(t))
        for j in range(len(t) - 49):
            if first[t[j : j + 50]] < i:
                gone[j : j + 50] = b"x" * 50
        spans = sum(1 for run in bytes(gone).split(b"\0") if run)
        want[i] = (len(t), gone.count(b"x"), spans, bytes(c for c, g in zip(t, gone) if not g))
    for size in (repeats.BLOCK_BYTES, 2000):
        monkeypatch.setattr(repeats, "BLOCK_BYTES", size)
        monkeypatch.setattr(repeats, "SHARD_BYTES", size)
        got = repeats.cut_repeats(table(spark, texts()), "doc_id", "text").collect()
        assert {r[0]: (*r[1:4], bytes(r[4])) for r in got} == want


def test_only_repeated_strings_are_sorted_and_in_parts(monkeypatch):
    rng = np.random.default_rng(5)
    shared = [rng.bytes(60) for _ in range(200)]
    docs = [7, 3]
    pieces = [[own + bytes([doc]) + rng.bytes(39) for own in shared] for doc in docs]
    told = pa.table(
        {
            "block": [0, 1],
            "shard": [0, 0],
            "sizes": [pack(np.full(200, 100, np.uint32))] * 2,
            "docs": [pack(np.full(200, doc)) for doc in docs],
            "anchors": [pack(np.arange(200, dtype=np.uint32))] * 2,
            "text": [pack(b"".join(own)) for own in pieces],
        }
    )
    sizes = []
    order = repeats.suffix_array
    monkeypatch.setattr(repeats, "suffix_array", lambda data: sizes.append(len(data)) or order(data))
    monkeypatch.setattr(repeats, "PART_BYTES", 5000, raising=False)
    lows = [unpack(low, np.int64).reshape(200, 51) for low in repeats._first_owners(told)["lows"].to_pylist()]
    for doc, low in zip(docs, lows):
        assert (low[:, :11] == 3).all() and (low[:, 11:] == doc).all()
    assert max(sizes) <= 5000 and sum(sizes) == 2 * 200 * 60


def test_memory_of_a_task_does_not_follow_the_batch():
    text = "".join(f"word{i} " for i in range(400))
    batch = pa.record_batch([pa.array(range(2000)), pa.array([text] * 2000)], names=["key", "text"])
    none = abuse.Marks(0.0, np.empty(0, np.int64), np.empty(0), 0.0)
    tracemalloc.start()
    for _ in quality._measure(iter([batch]), none):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20, peak


def test_tokens_equal_the_reference_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    odd = ["It's  12 o'clock!!", "<|endoftext|>a <|startoftext|>", "ΑΣ ΑΣ.", "é a\x1cb", "一二三 ²½", "😀😀 a_b"]
    rows = texts() + list(enumerate(odd, 300))
    with open(path) as f:
        got = bpe.encode_texts(table(spark, rows), "doc_id", "text", f.read()).collect()
    assert len(got) == len(rows)
    by_id = dict(rows)
    for r in got:
        ids = reference.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == reference.decode(ids, skip_special_tokens=False)


def test_fingerprints_share_what_texts_share(spark):
    rows = texts()
    got = {r.doc_id: r for r in winnow.edit_fingerprints(table(spark, rows), "doc_id", "text", 3).collect()}
    order = sorted(rows, reverse=True)
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        t, after = t or "", after or ""
        cut = len(t) // 3
        edited = t[: len(t) - cut] + after[:cut]
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    a, b = "q" * 5 + "the shared passage is exactly as long as needed", "zz the shared passage is exactly as long as needed"
    assert set(winnow.fingerprint(a.encode()) >> np.uint64(30)) & set(winnow.fingerprint(b.encode()) >> np.uint64(30))


def test_packing_respects_room_copies_and_sources(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([0, 5, 40, 90, 230]), f"s{min(i % 12, 6)}", i % 150) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, size int, source string, copies long")
    got = packing.pack_documents(df, "doc_id", "size", "source", "copies", length=100).collect()
    sizes, bins = {i: s for i, s, _, _ in rows}, {}
    for r in got:
        sizes[r.doc_id] -= r.n_tokens
        bins.setdefault((r.pack, r.bin), []).append(r)
    assert not any(sizes.values())
    copies = {i: c for i, _, _, c in rows}
    for held in bins.values():
        held.sort(key=lambda r: (r.bin_offset, r.n_tokens))
        assert sum(r.n_tokens for r in held) <= 100
        assert all(a.bin_offset + a.n_tokens <= b.bin_offset for a, b in zip(held, held[1:]))
        assert len({copies[r.doc_id] for r in held}) == len(held)


def test_site_lines(spark):
    rows = [(i, "a", ["menu", f"text {i}", "menu"]) for i in range(8)] + [(9, "b", ["menu"]), (10, None, None)]
    df = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    got = {r.page_id: r for r in lines.drop_site_lines(df, "page_id", "host", "lines").collect()}
    assert got[3].lines == ["text 3"] and got[3].n_dropped == 2
    assert got[9].lines == ["menu"] and got[10].lines == []


def test_lines_of_small_sites_are_judged_too(spark):
    rows = [(i, "small", ["menu", f"text {i}"]) for i in range(4)] + [(i, "pair", ["top", f"text {i}"]) for i in (4, 5)]
    df = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    got = {r.page_id: r.lines for r in lines.drop_site_lines(df, "page_id", "host", "lines").collect()}
    assert got == {i: [f"text {i}"] for i in range(6)}


def test_lists_are_judged_at_fetch_time(spark):
    captures = spark.createDataFrame(
        [(1, "http://a.b.com/x/y?q", 5), (2, "http://a.b.com/x/y", 15), (3, "http://a.b.com/x/y", 25), (4, None, 5), (5, "no url", 5)],
        "id long, url string, at long",
    )
    listed = [("b.com", 0, "block"), ("a.b.com/x", 10, "allow"), ("a.b.com/x", 20, None), (None, 0, "block")]
    entries = spark.createDataFrame(listed, "entry string, since long, action string")
    got = {r.id: (r.entry, r.kept) for r in urls.judge_captures(captures, "id", "url", "at", entries).collect()}
    assert got == {1: ("b.com", False), 2: ("a.b.com/x", True), 3: ("b.com", False), 4: (None, True), 5: (None, True)}


def test_entries_match_at_any_depth_however_they_are_written(spark):
    pages = ["http://www.a.com/1/2/3/4", "http://a.com/1/2/x", "https://B.org/p?id=1", "https://b.org/p?id=2", "http://c.net/"]
    captures = spark.createDataFrame([(i, u, 5) for i, u in enumerate(pages)], "id long, url string, at long")
    listed = [("a.com/1/2/3", 0, "block"), ("https://www.b.org/p?id=1", 0, "block"), ("WWW.C.net", 0, "block")]
    entries = spark.createDataFrame(listed, "entry string, since long, action string")
    got = {r.id: r.entry for r in urls.judge_captures(captures, "id", "url", "at", entries).collect()}
    assert got == {0: "a.com/1/2/3", 1: None, 2: "b.org/p?id=1", 3: None, 4: "c.net"}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows, good = [], {}
    for i in range(400):
        own = [word() for _ in range(30)]
        good[i] = int(i % 4 > 0)
        rows.append((i, " ".join(own) if good[i] else "!! ".join(own).upper()))
    known = spark.createDataFrame([(i, g, 0) for i, g in good.items() if i % 2], "key long, good int, toxic int")
    got = quality.score_quality(table(spark, rows), "doc_id", "text", "source", "lang", known).collect()
    assert all(r.kept == bool(good[r.doc_id]) for r in got if not r.doc_id % 2)


def test_abusive_words_on_held_out_rows(spark):
    """Made-up stems stand for insults; one that is inflected and one that others use by chance."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows, toxic = [], {}
    for i in range(600):
        own = [word() for _ in range(40)]
        toxic[i] = int(i % 5 == 0)
        if toxic[i]:
            own[5:5] = ["Zonkard" + rng.choice(["", "en", "er"]) + "!", "vrümpel"]
        elif i % 50 == 1:
            own = own * 10 + ["vrümpel"]
        rows.append((i, " ".join(own)))
    odd = [(600, None), (601, ""), (602, "zonk"), (None, "abc")]
    known = spark.createDataFrame([(i, 1, t) for i, t in toxic.items() if i % 2], "key long, good int, toxic int")
    got = quality.score_quality(table(spark, rows + odd), "doc_id", "text", "source", "lang", known).collect()
    assert len(got) == 604
    assert {r.doc_id for r in got if not r.kept} == {i for i, t in toxic.items() if t}


def test_word_stems():
    data, bounds = flat_text(pa.array(["", "Abc abcd", None, "EFGHijklm-no", "Ünter"]))
    stems, text = abuse.word_stems(data, bounds)
    assert [int(s).to_bytes(6, "little").rstrip(b"\0") for s in stems] == [b"abcd", b"efghij", "Ünter".encode()]
    assert text.tolist() == [1, 3, 4]


def test_words_that_fit_score_higher(spark):
    """In training texts every word follows from its neighbours; shuffled ones score lower."""
    rng = random.Random(2)
    cycle = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta"]
    rows = []
    for i in range(600):
        start = rng.randrange(6)
        own = [cycle[(start + j) % 6] for j in range(60)]
        if i % 50 == 0:
            rng.shuffle(own)
        rows.append((i, " ".join(own)))
    got = {r.doc_id: r.per_word for r in scoring.score_texts(table(spark, rows), "doc_id", "text").collect()}
    odd = [v for i, v in got.items() if i % 50 == 0]
    assert max(odd) < min(v for i, v in got.items() if i % 50)


def test_every_word_has_its_own_frequency(spark, monkeypatch):
    """Words beyond any fixed number of hashes keep their own counts; classes grow with them."""
    monkeypatch.setattr(scoring, "SHARD_BLOCKS", 2)
    rows = [(i, " ".join(f"w{i * 500 + j}" for j in range(500))) for i in range(400)]
    rows += [(i, "often " * 500) for i in range(400, 440)]
    got = {r.doc_id: r for r in scoring.score_texts(table(spark, rows), "doc_id", "text").collect()}
    # 200,000 words occur once each among 220,000: no context makes them likelier than chance.
    once = [got[i].per_word for i in range(400)]
    assert max(once) - min(once) < 0.5
    assert abs(np.mean(once) + np.log(200_000)) < 0.5
    assert scoring.Classes.shape(200_000)[1] > 4 * scoring.Classes.shape(2_000)[1]


def test_texts_that_are_not_compared_are_left_out_before_the_join(spark):
    rows = spark.range(2000).selectExpr("id as key", "cast(id as string) as text")
    nodes = spark.createDataFrame([(5,), (1999,), (700,)], "node long")
    left = {r.key: r.text for r in near._likely(rows, nodes, 2000).collect()}
    assert {5: "5", 700: "700", 1999: "1999"}.items() <= left.items()
    assert len(left) < 50


def test_near_groups_never_keep_two_python_workers_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(near, "CLOSE", 2)
    kind, plans = type(spark.range(1)), []
    plain = kind.mapInArrow

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return plain(df, *args, **options)

    monkeypatch.setattr(kind, "mapInArrow", noted)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(6)] + [(9, "another text")]
    got = near.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in got} == dict.fromkeys(range(6), 0) | {9: 9}
    # What a Python function reads comes from files or from Spark, not from another function.
    assert len(plans) > 5 and not any("InArrow" in plan for plan in plans)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)] + [(1050, 3)]
    found = components(spark.createDataFrame(chain + star + [(9, 9)], "a long, b long")).collect()
    want = {i: 100 for i in range(100, 161)} | {i: 3 for i in (3, 7, *range(1000, 1100))}
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
