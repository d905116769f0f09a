"""Compare a Spark result with DuckDB running result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["bet_slip", "slip_changes", "sensor_readings", "gate_switches"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


#: Digits that count in results with means, which add up doubles in any order.
DIGITS = {"sensor_window_averages": 12, "gate_session_report": 12, "wins_beyond_chance": 12}


def _norm(v, digits=17):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", Decimal(repr(v) if digits >= 17 else f"{v:.{digits}g}").normalize())
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return ("num", Decimal(v))
    return ("v", v)


def rows_of(records, digits=17) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def compare(df, sql: str, data_dir: str, digits: int = 17) -> tuple[Counter, Counter]:
    """Return (only in Spark, only in DuckDB) as multisets of normalised rows."""
    got = rows_of((tuple(r) for r in df.collect()), digits)
    con = duck(data_dir)
    want = rows_of(con.execute(sql).fetchall(), digits)
    return got - want, want - got


def assert_same(df, sql: str, data_dir: str, digits: int = 17) -> None:
    extra, missing = compare(df, sql, data_dir, digits)
    assert not extra and not missing, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} only in SQL, e.g. {list(missing)[:3]}"
    )
