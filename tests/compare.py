"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from matchmart.tables import SOURCE_TABLES


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "__int__") and type(value).__name__ == "Decimal":
        return round(float(value), 6)
    return value


def spark_rows(df) -> list[tuple]:
    # Collect through pandas-free rows; instants are rendered in UTC by the
    # session (tests run with a UTC session time zone).
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_multiset(df, tables_dir: str, sql: str, columns: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    columns = columns or cols
    got = spark_rows(df.select(*columns))
    want = [tuple(_norm(v) for v in row) for row in (tuple(r[cols.index(c)] for c in columns) for r in expected)]
    got_c, want_c = Counter(got), Counter(want)
    if got_c != want_c:
        missing = list((want_c - got_c).elements())[:5]
        extra = list((got_c - want_c).elements())[:5]
        raise AssertionError(
            f"result differs: {len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
