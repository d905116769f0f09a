"""Mixing sources of texts to target weights.

Each source gets a budget of words: its weighted share of the mix, up to a number of
passes over all its texts, with what is above that shared out among the others. Texts
are put in a random but repeatable order by a hash, sorted by ranges of it within each
source, and a distributed running sum of their words says where the budget ends. A text
is taken once for every whole pass that the budget pays for, and in the last pass up to
the word at which the budget is spent.

Only text lengths and hashes are sorted. They are written once, and a source with a third
of all texts is spread over as many tasks as its hashes have ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.tables import documents
from tidegate.operators.scan import Running, row_numbers, running
from tidegate.session import run_dir

#: How much a mix takes of all words, and how often it may take a text.
SHARE, PASSES = 1.5, 2
WEIGHTS = (5, 2, 1)
RANGE_ROWS = 100_000


def count_words(text: Column) -> Column:
    """Number of stretches without ASCII white space (null: 0)."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def weights_in_turn(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sizes`` (one row per ``source``) with ``weight``: the weights in turn, by name, null last."""
    folder = run_dir(sizes.sparkSession, "source_order")
    nameless = F.col("source").isNull()
    placed = sizes.orderBy(nameless, "source").select("*", nameless.alias("nameless"))
    placed.withColumn("range", F.spark_partition_id()).write.parquet(folder + "/sources")
    placed = sizes.sparkSession.read.parquet(folder + "/sources")
    ranked = row_numbers(placed, ["nameless", "source"], F.col("range"), "rank")
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    return ranked.select(*sizes.columns, weight.alias("weight"))


def share_out(weighted: DataFrame, total: float, passes: float) -> DataFrame:
    """Add ``target``: each source's share of ``total`` by ``weight``, at most ``passes`` times its ``source_size``.

    What the limit leaves over is shared out again by weight until no source is above it.
    """
    limit = F.lit(passes) * F.col("source_size")
    per_weight = 0.0
    while True:
        full = F.col("weight") * F.lit(per_weight) >= limit
        taken, open_weight = weighted.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        # Each round fills at least one more source, or ends.
        rate = (total - taken) / open_weight if open_weight else per_weight
        if rate <= per_weight:
            return weighted.withColumn("target", F.least(F.col("weight") * F.lit(per_weight), limit))
        per_weight = rate


def mix_sources(
    df: DataFrame, key: str, source: str, size: str, weights: Sequence[float] | DataFrame = WEIGHTS,
    share: float = SHARE, passes: float = PASSES, seed: int = 0,
) -> DataFrame:
    """How many words of each text a mix of all sources takes.

    ``weights`` is a table (``source``, ``weight``; sources absent from it take no part), or
    numbers given to the sources in turn by name, null last. The mix holds ``share`` times all
    words and no text more than ``passes`` times. Returns ``key, source, size, source_size,
    target, taken``, one row per input row; ``taken`` adds up to the rounded target of each
    source. Null and zero sizes take nothing; a null source is a source; repeated rows count
    each. Runs with the same ``seed`` agree. Other columns are ignored.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "mixing")
    amount = F.coalesce(df[size].cast("long"), F.lit(0))
    df.select(
        df[key].alias("key"), df[source].alias("source"), amount.alias("size"),
        F.xxhash64(F.lit(seed), df[key], amount).alias("draw"),
    ).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("texts"))
    if isinstance(weights, DataFrame):
        of = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
        weighted = sizes.join(of, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, ["weight"])
    else:
        weighted = weights_in_turn(sizes, weights)
    weighted.write.parquet(f"{folder}/weighted")
    weighted = spark.read.parquet(f"{folder}/weighted")
    words, texts = weighted.agg(F.sum("source_size"), F.sum("texts")).first()
    targets = share_out(weighted, share * (words or 0), passes).select(
        F.col("source").alias("of"), "source_size", "target"
    )

    # Ranges of the hash: small ones, and enough of them for one source to use all tasks.
    ranges = max((texts or 0) / RANGE_ROWS, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.shiftright("draw", 64 - math.ceil(math.log2(ranges)))
    before = running(
        rows, ["source"], ["draw", "key", "size"], bucket, [Running("before", "sum", F.col("size"))], "rows_before"
    )
    budget, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    cycles = F.floor(budget / whole)
    rest = budget - cycles * whole - F.coalesce("before", F.lit(0))
    taken = cycles * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    out = before.join(targets, F.col("source").eqNullSafe(F.col("of")))
    return out.select(F.col("key").alias(key), "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by source, as words taken of each."""
    docs = documents(spark, data_dir)
    counted = docs.select("doc_id", "source", count_words(F.col("text")).alias("words"))
    return mix_sources(counted, "doc_id", "source", "words").select("doc_id", "size", "source_size", "target", "taken")
