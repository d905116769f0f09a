"""Site lines and URL lists against plain Python over random rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tidegate.llm import lines, urls


def test_site_lines_match_brute_force(spark):
    rng = random.Random(5)
    words = ["menu", "Menu", "notice", "", *[f"line {i}" for i in range(12)]]
    rows = [(i, rng.choice(["a.org", "b.org", "c.org", None]), rng.choices(words, k=rng.randrange(9))) for i in range(60)]
    rows += [rows[0], rows[1], (60, "a.org", None), (61, "single.org", ["menu", "menu"])]
    pages, having = Counter(host for _, host, _ in rows), defaultdict(Counter)
    for _, host, own in rows:
        having[host].update(set(own or []))

    def stays(host, line):
        return having[host][line] < 2 or having[host][line] <= 0.3 * pages[host]

    want = Counter((key, host, tuple(x for x in own or [] if stays(host, x))) for key, host, own in rows)
    df = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    out = lines.drop_site_lines(df, "page_id", "host", "lines", ratio=0.3).collect()
    assert Counter((r.page_id, r.host, tuple(r.lines)) for r in out) == want
    assert 0 < sum(r.n_dropped for r in out) < sum(r.n_lines for r in out)
    assert lines.drop_site_lines(df.limit(0), "page_id", "host", "lines").count() == 0


def test_list_decisions_match_brute_force(spark):
    rng = random.Random(6)
    names = ["x.org", "a.x.org", "a.x.org/p", "a.x.org/p/q", "y.org/p"]
    entries = list({(rng.choice(names), rng.randrange(20)): rng.choice(["block", "allow", None]) for _ in range(40)}.items())
    entries = [(name, since, action) for (name, since), action in entries]
    # Entries that could concern each address, the most specific first.
    concern = {
        "http://a.x.org/p/q": ["a.x.org/p/q", "a.x.org/p", "a.x.org", "x.org"], "https://www.x.org/": ["x.org"],
        "http://a.x.org/pq": ["a.x.org", "x.org"], "http://y.org/p?z=1": ["y.org/p"], "http://z.org": [],
    }
    captures = [(i, rng.choice(list(concern)), rng.randrange(-2, 22)) for i in range(80)]
    captures += [captures[0], (80, None, 3), (81, "http://x.org", None)]

    def decide(url, fetched):
        for name in concern.get(url, []) if fetched is not None else []:
            states = [(since, action) for entry, since, action in entries if entry == name and since <= fetched]
            if states and max(states, key=lambda s: s[0])[1]:
                return name, max(states, key=lambda s: s[0])[1]
        return None, None

    df = spark.createDataFrame(captures, "id long, url string, at long")
    listed = spark.createDataFrame(entries, "entry string, since long, action string")
    out = urls.judge_captures(df, "id", "url", "at", listed).collect()
    assert Counter((r.id, r.entry, r.action) for r in out) == Counter((i, *decide(u, t)) for i, u, t in captures)
    assert all(r.kept == (r.action != "block") for r in out)
    assert urls.judge_captures(df.limit(0), "id", "url", "at", listed).count() == 0
    assert urls.judge_captures(df, "id", "url", "at", listed.limit(0)).where("kept").count() == len(captures)
