"""Judging page captures by the URL lists that were in force when they were fetched.

Lists change: an entry is added, turned from block to allow, or withdrawn. Its dated
states become validity intervals, each lasting until the next. A capture is matched with
every entry that could concern it (its full address, its host with any number of the first
parts of its path, its host and parent domains) in the state valid at fetch time, and the
most specific entry decides. Entries are written like captures before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.llm.lines import host_of


def _path_parts(url: Column) -> Column:
    path = F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    return F.filter(F.split(path, "/"), lambda p: p != "")


def _query(url: Column) -> Column:
    """``?`` and what follows it; empty if nothing does."""
    return F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1)


def entry_name(entry: Column) -> Column:
    """An entry as ``url_keys`` writes it: without scheme, user, port, ``www.`` and end slash."""
    url = F.when(entry.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), entry).otherwise(F.concat(F.lit("http://"), entry))
    host = host_of(url)
    name = F.concat(F.concat_ws("/", F.concat(F.array(host), _path_parts(url))), _query(url))
    return F.when(host.isNotNull(), name)


def url_keys(url: Column) -> Column:
    """Entries that could concern a URL, the most specific first: host/a/b?q, host/a/b, host/a, host, parents."""
    host, parts, query = host_of(url), _path_parts(url), _query(url)
    names = F.split(host, r"\.")
    full = F.concat(F.concat_ws("/", F.concat(F.array(host), parts)), query)
    deep = F.transform(
        F.sequence(F.size(parts), F.lit(0), F.lit(-1)),
        lambda n: F.concat_ws("/", F.concat(F.array(host), F.slice(parts, F.lit(1), n))),
    )
    # Parent domains down to two names; a single name is no site.
    parents = F.transform(
        F.when(F.size(names) > 2, F.sequence(F.lit(2), F.size(names) - 1)).otherwise(F.array().cast("array<int>")),
        lambda n: F.array_join(F.slice(names, n, F.size(names)), "."),
    )
    exact = F.when(query != "", F.array(full)).otherwise(F.array().cast("array<string>"))
    return F.when(host.isNotNull(), F.concat(exact, deep, parents))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``[since, until)`` of each entry's states (``entry, action``).

    ``entries`` has ``entry``, ``since`` and ``action`` (``block``, ``allow`` or null
    for withdrawn). Entries that differ only in how they are written (``entry_name``) are one.
    Of states with the same date the alphabetically last counts, a withdrawal only if
    alone. Rows without entry, host or date are ignored.
    """
    named = entries.select(entry_name(F.col("entry")).alias("entry"), "since", "action")
    dated = named.where("entry is not null and since is not null")
    single = dated.groupBy("entry", "since").agg(F.max("action").alias("action"))
    until = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    return single.withColumn("until", until).where("action is not null")


def judge_captures(captures: DataFrame, key: str, url: str, fetched: str, entries: DataFrame) -> DataFrame:
    """Decision for every capture: ``key, url, fetched, entry, action, kept``.

    ``entry`` is the most specific one in force at ``fetched`` (null if none) and
    ``kept`` is false where it blocks. Captures without URL, host or time match nothing
    and stay. Repeated rows are judged each. Other columns are ignored.
    """
    rows = captures.select(
        captures[key].alias("key"), captures[url].alias("url"), captures[fetched].alias("fetched")
    )
    keyed = rows.distinct().select("key", "url", "fetched", F.posexplode(url_keys(F.col("url"))).alias("rank", "name"))
    states = validity(entries)
    # States of one entry do not overlap, so a capture meets at most one of each.
    hits = keyed.join(
        states,
        (F.col("name") == F.col("entry"))
        & (F.col("fetched") >= F.col("since"))
        & (F.col("until").isNull() | (F.col("fetched") < F.col("until"))),
    )
    decided = hits.groupBy("key", "url", "fetched").agg(F.min(F.struct("rank", "entry", "action")).alias("hit"))
    decided = decided.select(F.struct("key", "url", "fetched").alias("capture"), "hit")
    here = F.struct("key", "url", "fetched").eqNullSafe(F.col("capture"))
    return rows.join(decided, here, "left").select(
        F.col("key").alias(key),
        F.col("url").alias(url),
        F.col("fetched").alias(fetched),
        F.col("hit.entry").alias("entry"),
        F.col("hit.action").alias("action"),
        F.coalesce(F.col("hit.action") != "block", F.lit(True)).alias("kept"),
    )
