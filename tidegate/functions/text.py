"""Text renderings of readings and slips, as the monitors print them.

All renderings are Spark expressions, so formatting stays in generated code
instead of a Python function per row, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_double(c: Column) -> Column:
    """Shortest text that reads back to the same double, in plain notation with
    at least one fractional digit (``21.5``, ``-127.0``, ``0.00001``).

    Spark renders a double with the shortest round-trip digits but switches to
    exponent form (``1.0E-5``, ``1.5E7``) outside [1e-3, 1e7); that form is
    rewritten here by moving the point. Null gives null.
    """
    s = c.cast("string")
    mant = F.substring_index(s, "E", 1)
    exp = F.substring_index(s, "E", -1).cast("int")
    neg = mant.startswith("-")
    sign = F.when(neg, F.lit("-")).otherwise(F.lit(""))
    digits_all = F.regexp_replace(F.regexp_replace(mant, "-", ""), r"\.", "")
    # Significant digits without trailing zeros (at least one kept).
    digits = F.regexp_replace(digits_all, r"(?<=.)0+$", "")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_only = F.concat(sign, digits, F.repeat(F.lit("0"), exp - n + 1), F.lit(".0"))
    split = F.concat(
        sign,
        F.substring(digits, F.lit(1), exp + 1),
        F.lit("."),
        F.substring(digits, exp + 2, n),
    )
    expanded = F.when(exp < 0, small).when(n <= exp + 1, int_only).otherwise(split)
    return F.when(s.contains("E"), expanded).otherwise(s)


def reading_line(id_col: Column, ts: Column, temperature: Column) -> Column:
    """``(id, timestamp, temperature)``, with ``null`` for a missing value."""
    return F.concat(
        F.lit("("),
        F.coalesce(id_col, F.lit("null")),
        F.lit(", "),
        F.coalesce(ts.cast("string"), F.lit("null")),
        F.lit(", "),
        F.coalesce(plain_double(temperature), F.lit("null")),
        F.lit(")"),
    )


def utc_text(ts: Column) -> Column:
    """A timestamp as ``EEE MMM dd HH:mm:ss UTC yyyy`` in UTC, fraction dropped."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "EEE MMM dd HH:mm:ss 'UTC' yyyy")


# Field labels of the printed slip, in print order, with their columns.
SLIP_FIELDS = [
    ("id", "id"),
    ("createdDate", "created_date"),
    ("createdBy", "created_by"),
    ("lastModifiedDate", "last_modified_date"),
    ("lastModifiedBy", "last_modified_by"),
    ("gameCode", "game_code"),
    ("odds", "odds"),
    ("wagerAmount", "wager_amount"),
    ("initWagerAmount", "init_wager_amount"),
    ("payoffAmount", "payoff_amount"),
    ("returnAmount", "return_amount"),
    ("playerId", "player_id"),
]

_DATES = {"created_date", "last_modified_date"}


def slip_line(prefix: str = "") -> Column:
    """``BetSlip(id=…, createdDate=…, …, playerId=…)`` from the slip columns.

    Dates print in UTC, amounts as plain decimals with two places, text raw, and
    any null as ``null``.
    """
    parts = []
    for i, (label, column) in enumerate(SLIP_FIELDS):
        c = F.col(prefix + column)
        text = utc_text(c) if column in _DATES else c.cast("string")
        parts.append(F.lit(("" if i == 0 else ", ") + label + "="))
        parts.append(F.coalesce(text, F.lit("null")))
    return F.concat(F.lit("BetSlip("), *parts, F.lit(")"))
