"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "telemetry_raw", "ip_ranges", "allow_list", "location_points", "access_log", "customer", "supplier",
    "part", "orders", "lineitem", "events", "documents", "embeddings", "labels", "nation", "region",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sig(v: float, digits: int) -> float:
    """Round to ``digits`` decimals, or to 10 significant digits for large magnitudes."""
    if v == 0 or math.isinf(v):
        return v
    mag = int(math.floor(math.log10(abs(v))))
    return round(v, min(digits, 9 - mag))


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _sig(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _sig(float(v), digits)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(tables_dir, sql, digits=6):
    res = duck(tables_dir).execute(sql).fetchall()
    return sorted((tuple(_norm(x, digits) for x in r) for r in res), key=repr)


def assert_same(df, tables_dir, sql, digits=6):
    got = rows_of_spark(df, digits)
    exp = rows_of_sql(tables_dir, sql, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
