"""Change-data-capture envelopes: parse, filter, decode, quarantine, feed.

A change row is ``(seq, value)``: a log position and one envelope as JSON text,
``{"before": IMAGE, "after": IMAGE, "source": {"db", "table", ...}, "op", "ts_ms"}``.
Some envelopes arrive wrapped as ``{"schema": ..., "payload": ENVELOPE}``; the
payload is read as the envelope. A null value is a tombstone.

Each text is parsed once by ``from_json`` with a fixed schema. A field of another
type than expected reads as null, so an odd row of another table stays readable, and
amounts are checked one by one, so that a number or base64 bytes in place of decimal
text marks that row. Copies of a position are identical, so every decoder keeps one row
per distinct ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidegate import schemas as S
from tidegate.operators.scan import order_bucket, row_numbers

# The table this library captures, as 'db.table'.
CAPTURED = ["wager_core.bet_slip"]

ENV = "_env"
READABLE = "_readable"
WRAPPED = "_wrapped"
BAD_AMOUNT = "_bad_amount"

# An amount in decimal text: digits, an optional point and up to two decimals.
AMOUNT_TEXT = r"\A[0-9]+(\.[0-9]{0,2})?\z"


# Follows the text in its array, so that nothing after the first object goes unnoticed.
_END = "_end"


def read_envelopes(changes: DataFrame, envelope: T.StructType, value: str = "value") -> DataFrame:
    """Add the envelope of each change row, read as ``envelope``, and how it was found.

    ``_readable``: the text is exactly one JSON object; ``_wrapped``: it carries its
    envelope under ``payload``; ``_env``: the envelope itself.
    """
    # What a text may hold: a bare envelope, or one wrapped with its schema under ``payload``.
    either = T.StructType([T.StructField("payload", envelope), *envelope.fields, T.StructField(_END, T.BooleanType())])
    text = F.concat(F.lit("["), F.col(value), F.lit(f',{{"{_END}":true}}]'))
    parsed = _apart(changes, F.from_json(text, T.ArrayType(either)).alias("_raw"))
    raw = F.get("_raw", F.lit(0))
    ended = (F.size("_raw") == 2) & F.get("_raw", F.lit(1))[_END]
    readable = F.coalesce(ended & raw.isNotNull(), F.lit(False))
    wrapped = readable & raw["payload"].isNotNull()
    bare = F.struct(*[raw[f.name].alias(f.name) for f in envelope.fields])
    env = F.when(wrapped, raw["payload"]).when(readable, bare)
    return _apart(parsed, readable.alias(READABLE), wrapped.alias(WRAPPED), env.alias(ENV)).drop("_raw")


def parse(changes: DataFrame, value: str = "value", envelope: T.StructType = S.ENVELOPE) -> DataFrame:
    """``read_envelopes`` with the after-image's amounts as text, and their check.

    ``_bad_amount``: some after-image amount is present but not decimal text, or does not fit
    ``decimal(19,2)``.
    """
    out = read_envelopes(changes, envelope, value)
    after = F.col(f"{ENV}.after")
    image = F.struct(
        *[
            (amount_text(after[n]) if n in S.AMOUNT_COLUMNS else after[n]).alias(n)
            for n in S.SLIP_COLUMNS
        ]
    )
    whole = F.col(ENV).withField("after", F.when(after.isNotNull(), image))
    out = _apart(out, whole.alias("_whole")).drop(ENV).withColumnRenamed("_whole", ENV)
    return out.withColumn(BAD_AMOUNT, _bad_amount(F.col(f"{ENV}.after")))


def _apart(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns`` as the only row of a generator.

    Filters on what it yields cannot be pushed below it and projections do not merge with
    it, so Catalyst copies the expressions nowhere and each is computed once.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def amount_text(amount: Column) -> Column:
    """The text of an amount sent as a JSON string; any other value is marked as no text."""
    text = F.schema_of_variant(amount) == "STRING"
    return F.when(amount.isNotNull() & ~F.is_variant_null(amount), F.when(text, amount.cast("string")).otherwise("not text"))


def amount_ok(text: Column) -> Column:
    """Whether an amount's text is decimal text that fits (null does)."""
    return text.isNull() | (
        text.rlike(AMOUNT_TEXT) & text.try_cast(S.AMOUNT).isNotNull()
    )


def _bad_amount(after: Column) -> Column:
    ok = F.lit(True)
    for name in S.AMOUNT_COLUMNS:
        ok = ok & amount_ok(after[name])
    return after.isNotNull() & ~ok


def is_captured(tables: Sequence[str] = CAPTURED) -> Column:
    """True for readable envelopes whose source is one of ``tables`` ('db.table'), exactly."""
    source = F.col(f"{ENV}.source")
    names = [table.split(".", 1) for table in tables]
    same = reduce(or_, [(source["db"] == db) & (source["table"] == name) for db, name in names])
    return F.col(READABLE) & F.coalesce(same, F.lit(False))


def filter_tables(changes: DataFrame, tables: Sequence[str] = CAPTURED) -> DataFrame:
    """Keep change rows whose envelope comes from one of ``tables``.

    Tombstones and unreadable text are dropped; repeated deliveries stay.
    """
    return parse(changes).where(is_captured(tables)).select(*changes.columns)


def typed_image(image: Column) -> list[Column]:
    """The 12 slip columns of an image: dates as UTC timestamps from epoch
    microseconds, amounts read exactly from their text."""
    cols = []
    for field in S.SLIP.fields:
        c = image[field.name]
        if field.name in S.DATE_COLUMNS:
            c = F.timestamp_micros(c)
        elif field.name in S.AMOUNT_COLUMNS:
            c = c.try_cast(S.AMOUNT)
        cols.append(c.cast(field.dataType).alias(field.name))
    return cols


def decoded(parsed: DataFrame) -> DataFrame:
    """``op``, the 12 slip columns and ``corrupt_record`` of parsed rows.

    Text that is not a JSON object, or whose after-image has an amount that is
    not decimal text, keeps its original text in ``corrupt_record`` and gets null
    ``op`` and slip columns. A delete has no after-image: its slip columns are
    null.
    """
    corrupt = ~F.col(READABLE) | F.col(BAD_AMOUNT)
    slip = [F.when(~corrupt, c).alias(f.name) for c, f in zip(typed_image(F.col(f"{ENV}.after")), S.SLIP.fields)]
    return parsed.select(
        "*",
        F.when(~corrupt, F.col(f"{ENV}.op")).alias("op"),
        *slip,
        F.when(corrupt, F.col("value")).alias("corrupt_record"),
    )


DECODED_COLUMNS = ["seq", "op", *S.SLIP_COLUMNS, "corrupt_record"]


def decode(
    changes: DataFrame, tables: Sequence[str] = CAPTURED, mode: str = "permissive"
) -> DataFrame:
    """Typed slip rows of the captured tables, one per distinct ``seq``.

    ``permissive``: unreadable text is kept with its text in ``corrupt_record``;
    ``failfast``: the job stops at the first undecodable row. Rows of other
    tables and tombstones are absent.
    """
    if mode not in ("permissive", "failfast"):
        raise ValueError(f"mode must be permissive or failfast, not {mode!r}")
    parsed = parse(changes).where(
        F.col("value").isNotNull() & (~F.col(READABLE) | is_captured(tables))
    )
    out = decoded(parsed).select(*DECODED_COLUMNS)
    if mode == "failfast":
        out = out.withColumn(
            "corrupt_record",
            F.when(
                F.col("corrupt_record").isNotNull(),
                F.raise_error(F.concat(F.lit("undecodable change at seq "), F.col("seq").cast("string"))),
            ).cast("string"),
        )
    return out.dropDuplicates(["seq"])


def quarantine(changes: DataFrame, tables: Sequence[str] = CAPTURED) -> DataFrame:
    """Change rows that cannot be decoded, with the reason, one per ``seq``.

    ``unparseable``: the text is not one JSON object (blank text included); ``bad_amount``: an envelope
    of a captured table whose after-image has an amount that is not decimal text.
    """
    parsed = parse(changes).where(F.col("value").isNotNull())
    reason = F.when(~F.col(READABLE), F.lit("unparseable")).when(
        is_captured(tables) & F.col(BAD_AMOUNT), F.lit("bad_amount")
    )
    return (
        parsed.select("seq", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["seq"])
    )


#: An envelope whose after-image is a list of members, whatever they are called.
MEMBERS = T.StructType(
    [T.StructField("after", T.MapType(T.StringType(), T.StringType())), T.StructField("source", S.SOURCE)]
)


def field_drift(changes: DataFrame, tables: Sequence[str] = CAPTURED) -> DataFrame:
    """Members of after-images that no slip column is named for, and columns they leave out.

    One row per ``field`` and ``problem`` (``unknown`` or ``missing``), with the number of log
    positions and the first and last of them. Names compare exactly; a member that is null is
    there.
    """
    images = read_envelopes(changes, MEMBERS).where(is_captured(tables) & F.col(f"{ENV}.after").isNotNull())
    known, sent = F.array(*map(F.lit, S.SLIP_COLUMNS)), F.map_keys(f"{ENV}.after")
    named = lambda names, problem: F.transform(names, lambda n: F.struct(n.alias("field"), F.lit(problem).alias("problem")))
    found = F.concat(named(F.array_except(sent, known), "unknown"), named(F.array_except(known, sent), "missing"))
    # Most images have no finding, so few rows are compared for repeats.
    told = images.select("seq", found.alias("found")).where(F.size("found") > 0).dropDuplicates(["seq"])
    return told.select("seq", F.inline("found")).groupBy("field", "problem").agg(
        F.count(F.lit(1)).alias("changes"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


OUTCOME = "outcome"


def decode_split(changes: DataFrame, path: str, tables: Sequence[str] = CAPTURED) -> tuple[DataFrame, DataFrame]:
    """Decode the captured tables and set undecodable rows aside, in one pass.

    Each distinct ``seq`` is written once under ``path``, partitioned by
    ``outcome``: ``decoded`` rows carry ``op`` and the slip columns, ``quarantine``
    rows their original text and reason. Returns both tables read back.
    """
    parsed = parse(changes).where(
        F.col("value").isNotNull() & (~F.col(READABLE) | is_captured(tables))
    )
    reason = F.when(~F.col(READABLE), F.lit("unparseable")).when(
        F.col(BAD_AMOUNT), F.lit("bad_amount")
    )
    rows = decoded(parsed).select(
        "seq", "op", *S.SLIP_COLUMNS,
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("decoded")).otherwise(F.lit("quarantine")).alias(OUTCOME),
    ).dropDuplicates(["seq"])
    rows.write.mode("errorifexists").partitionBy(OUTCOME).parquet(path)
    spark = changes.sparkSession
    out = spark.read.parquet(path)
    good = out.where(F.col(OUTCOME) == "decoded").select("seq", "op", *S.SLIP_COLUMNS)
    bad = out.where(F.col(OUTCOME) == "quarantine").select("seq", "value", "reason")
    return good, bad


def log_rows(changes: DataFrame, tables: Sequence[str] = CAPTURED) -> DataFrame:
    """Decodable changes of the captured tables, one per ``seq``: ``seq``, ``op``,
    ``ts_ms``, the 12 slip columns and ``before_id`` (the id a delete removes)."""
    parsed = parse(changes).where(is_captured(tables) & ~F.col(BAD_AMOUNT))
    return (
        parsed.select(
            "seq",
            F.col(f"{ENV}.op").alias("op"),
            F.col(f"{ENV}.ts_ms").alias("ts_ms"),
            *typed_image(F.col(f"{ENV}.after")),
            F.col(f"{ENV}.before.id").alias("before_id"),
        )
        .dropDuplicates(["seq"])
    )


FEED_COLUMNS = ["feed_order", "seq", "op", *S.SLIP_COLUMNS]
PHASE = "_phase"
POSITION = "_position"


def feed_rows(slips: DataFrame, changes: DataFrame, tables: Sequence[str] = CAPTURED) -> DataFrame:
    """The snapshot (op 'r', seq null) followed by the decodable log rows.

    ``_phase`` (0 snapshot, 1 log) and ``_position`` (id, then seq) give the feed
    order; ``before_id`` is kept for replicas.
    """
    snap = slips.select(
        F.lit(None).cast("long").alias("seq"),
        F.lit("r").alias("op"),
        *S.SLIP_COLUMNS,
        F.lit(None).cast("long").alias("before_id"),
        F.lit(0).alias(PHASE),
        F.col("id").alias(POSITION),
    )
    log = log_rows(changes, tables).select(
        "seq", "op", *S.SLIP_COLUMNS, "before_id", F.lit(1).alias(PHASE), F.col("seq").alias(POSITION)
    )
    return snap.unionByName(log)


def feed_bucket(slips: DataFrame, changes: DataFrame, target_rows: int = 2_000_000) -> Column:
    """Order buckets for the feed: id ranges of the snapshot, then seq ranges of
    the log. Sized from one small aggregate over each key column."""
    snapshot = order_bucket(slips, "id", target_rows, on=POSITION)
    log = order_bucket(changes, "seq", target_rows, on=POSITION)
    return F.struct(PHASE, F.when(F.col(PHASE) == 0, snapshot).otherwise(log).alias("range"))


def feed(slips: DataFrame, changes: DataFrame, tables: Sequence[str] = CAPTURED) -> DataFrame:
    """One typed feed with ``feed_order`` from 1: snapshot by id, then log by seq."""
    rows = feed_rows(slips, changes, tables)
    bucket = feed_bucket(slips, changes)
    ranked = row_numbers(rows, [PHASE, POSITION], bucket, "feed_order")
    return ranked


def snapshot_envelopes(slips: DataFrame, table: str = CAPTURED[0]) -> DataFrame:
    """Each table row as a whole change envelope in JSON text, op 'r'.

    All 12 columns are written, nulls as JSON null; dates as epoch microseconds,
    amounts as text with two decimals, so decoding the text returns the row.
    """
    db, name = table.split(".", 1)
    after = F.struct(
        *[
            (
                F.unix_micros(F.col(c))
                if c in S.DATE_COLUMNS
                else F.col(c).cast("string")
                if c in S.AMOUNT_COLUMNS
                else F.col(c)
            ).alias(c)
            for c in S.SLIP_COLUMNS
        ]
    )
    source = F.struct(
        F.lit(db).alias("db"), F.lit(name).alias("table"), F.lit("true").alias("snapshot")
    )
    env = F.struct(
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
        source.alias("source"),
        F.lit("r").alias("op"),
        F.lit(None).cast("long").alias("ts_ms"),
    )
    return slips.select("id", F.to_json(env, {"ignoreNullFields": "false"}).alias("value"))
