"""Exact duplicate texts, found by comparing lists of chunk identifiers.

A text is cut where its own content says so (after the first line or sentence end
beyond ``MIN_CHUNK`` characters, or else after ``MAX_CHUNK``), so equal texts are cut alike. Each distinct chunk is
compared once, under its hash, with every other chunk of that hash: a hash that only
one content has is the chunk's verified identifier, any other chunk is identified by
its SHA-256. Texts are equal when their ordered lists of identifiers are. After the
chunks are compared, only identifiers move, however long the texts are.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.llm.tables import documents

MIN_CHUNK, MAX_CHUNK = 1024, 8192
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.\n])|.{{1,{MAX_CHUNK}}}"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lowered and every other letter kept (null: empty)."""
    text = F.coalesce(text, F.lit(""))
    # Plain lower() is far faster and means the same where no other letters occur.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def ambiguous_hashes(chunks: DataFrame) -> DataFrame:
    """Hashes (``h``) that two or more different chunk texts share; usually none."""
    contents = chunks.distinct().groupBy("h").agg(F.count(F.lit(1)).alias("contents"))
    return contents.where("contents > 1").select("h")


def exact_groups(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per input row: its group of equal texts and the row that stays.

    Texts are equal when identical after lowering A-Z. Returns ``key, keep_id,
    group_size, kept, text_sha256``; of equal texts the largest key stays. Null texts
    equal the empty text. Null keys never stay beside a row with a key. Rows repeated
    with their key count each and are kept alike. Other columns are ignored.
    """
    texts = df.select(df[key].alias("key"), lower_ascii(df[text]).alias("text"))
    texts = texts.withColumn("sha", F.sha2(F.col("text").cast("binary"), 256))
    cut = texts.select(
        "key",
        "sha",
        F.posexplode_outer(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))).alias("at", "chunk"),
    )
    hashed = cut.withColumn("h", F.xxhash64("chunk"))
    ambiguous = ambiguous_hashes(hashed.select("h", "chunk")).withColumn("shared", F.lit(True))
    named = (
        hashed.select("key", "sha", "at", "h", F.sha2(F.col("chunk").cast("binary"), 256).alias("chunk_sha"))
        .join(ambiguous, "h", "left")
        .select("key", "sha", "at", F.when(F.col("shared"), F.col("chunk_sha")).otherwise(F.hex("h")).alias("id"))
    )
    # A set, so that a row repeated with its key has the same list as one row.
    first = F.coalesce("at", F.lit(0)) == 0
    listed = named.groupBy("key", "sha").agg(
        F.transform(F.sort_array(F.collect_set(F.struct("at", "id"))), lambda c: c["id"]).alias("recipe"),
        F.count_if(first).alias("copies"),
    )
    groups = listed.groupBy("recipe").agg(
        F.max("key").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    return (
        listed.join(groups, "recipe")
        .select(
            "key",
            "keep_id",
            "group_size",
            F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("sha").alias("text_sha256"),
            F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
        )
        .drop("copy")
        .withColumnRenamed("key", key)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_groups(documents(spark, data_dir), "doc_id", "text")
