"""Fixed schemas of the four inputs and of the change envelope.

Nothing is inferred: every reader and stream uses these types, and every field
is nullable because a change without an after-image decodes to an all-null row.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(19, 2)
TOTAL = T.DecimalType(38, 2)
RATIO = T.DecimalType(38, 6)

# The wager table, in its column order.
SLIP_COLUMNS = [
    "id",
    "created_by",
    "created_date",
    "last_modified_by",
    "last_modified_date",
    "game_code",
    "init_wager_amount",
    "odds",
    "payoff_amount",
    "return_amount",
    "wager_amount",
    "player_id",
]

# The five money columns of a slip.
AMOUNT_COLUMNS = [
    "init_wager_amount",
    "odds",
    "payoff_amount",
    "return_amount",
    "wager_amount",
]

# Date columns, carried in change images as epoch microseconds.
DATE_COLUMNS = ["created_date", "last_modified_date"]

SLIP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("last_modified_by", T.StringType()),
        T.StructField("last_modified_date", T.TimestampType()),
        T.StructField("game_code", T.StringType()),
        T.StructField("init_wager_amount", AMOUNT),
        T.StructField("odds", AMOUNT),
        T.StructField("payoff_amount", AMOUNT),
        T.StructField("return_amount", AMOUNT),
        T.StructField("wager_amount", AMOUNT),
        T.StructField("player_id", T.LongType()),
    ]
)

CHANGE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())]
)

READING = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("received_ms", T.LongType()),
    ]
)

SWITCH = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)

# A row image inside a change envelope, as sent: dates as epoch microseconds, amounts
# of any JSON type, so that text can be told from numbers and a badly encoded amount
# cannot spoil the whole record.
IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("created_date", T.LongType()),
        T.StructField("last_modified_by", T.StringType()),
        T.StructField("last_modified_date", T.LongType()),
        T.StructField("game_code", T.StringType()),
        T.StructField("init_wager_amount", T.VariantType()),
        T.StructField("odds", T.VariantType()),
        T.StructField("payoff_amount", T.VariantType()),
        T.StructField("return_amount", T.VariantType()),
        T.StructField("wager_amount", T.VariantType()),
        T.StructField("player_id", T.LongType()),
    ]
)

SOURCE = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("pos", T.LongType()),
    ]
)


def envelope(before: T.StructType) -> T.StructType:
    """A change envelope whose before-image is read as ``before``."""
    return T.StructType(
        [
            T.StructField("before", before),
            T.StructField("after", IMAGE),
            T.StructField("source", SOURCE),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ]
    )


# Most jobs need no more of a before-image than the id.
ENVELOPE = envelope(T.StructType([IMAGE["id"]]))
FULL_ENVELOPE = envelope(IMAGE)
