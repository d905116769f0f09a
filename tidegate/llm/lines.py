"""Removal of lines that most pages of a site repeat.

A line's frequency is the share of its host's pages that contain it. Menus, notices and
footers stand on most pages of a host whatever its size, while a sentence that recurs
now and then does not, so one ratio serves hosts of any size.

A host has few frequent lines: at most its mean number of lines per page divided by the
ratio. They are gathered per host and laid beside each of its pages, so lines are never
joined one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.tables import pages

#: Lines on more than this share of a host's pages, and on two at least, are dropped.
RATIO = 0.3


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port or ``www.``; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def html_lines(html: Column) -> Column:
    """Visible text of a page by blocks, trimmed; scripts, styles and comments are left out."""
    shown = F.regexp_replace(html, r"(?is)<(?:(script|style)\b.*?</\1\s*>|!--.*?-->)", " ")
    inline = F.regexp_replace(shown, r"(?i)</?(?:a|b|i|em|strong|span|small|u)\b[^>]*>", "")
    cut = F.split(F.coalesce(inline, F.lit("")), r"<[^>]*>|\n")
    return F.filter(F.transform(cut, F.trim), lambda line: line != "")


def drop_site_lines(df: DataFrame, key: str, host: str, lines: str, ratio: float = RATIO) -> DataFrame:
    """Drop from each page the lines that more than ``ratio`` of its host's pages contain.

    Returns ``key, host, n_lines, n_dropped, lines`` with the remaining lines in order.
    A line counts once per page, and one that a single page contains stays. Pages with a
    null host are judged as one site. Repeated rows count each. Other columns are ignored.
    """
    rows = df.select(
        df[key].alias("key"), df[host].alias("host"), F.coalesce(df[lines], F.array().cast("array<string>")).alias("lines")
    )
    totals = rows.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    counts = (
        rows.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("with_line"))
        .where(F.col("with_line") > 1)
    )
    frequent = (
        counts.join(totals.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
        .where(F.col("with_line") > F.col("pages") * ratio)
        .groupBy("of")
        .agg(F.collect_list("line").alias("frequent"))
    )
    kept = F.when(F.col("frequent").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("frequent", line))
    )
    return (
        rows.join(frequent, F.col("host").eqNullSafe(F.col("of")), "left")
        .select("key", "host", F.size("lines").alias("n_lines"), kept.alias("lines"))
        .select("key", "host", "n_lines", (F.col("n_lines") - F.size("lines")).alias("n_dropped"), "lines")
        .withColumnRenamed("key", key)
    )


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every page without those that its site repeats."""
    source = pages(spark, data_dir)
    cut = source.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("lines"))
    return drop_site_lines(cut, "page_id", "host", "lines")
