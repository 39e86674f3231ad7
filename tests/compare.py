"""Compare a Spark query with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "alert_lines", "feed_snapshots", "crash_csv", "state_lookup", "waybill_records",
    "route_legs", "railroad_roster", "location_points", "region_polygons", "recent_crash_csv",
]


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, digits: int = 6) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, data_dir)
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names], (s_names, d_names)
    s_count = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    d_count = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    only_spark = list((s_count - d_count).elements())[:5]
    only_duck = list((d_count - s_count).elements())[:5]
    assert not only_spark and not only_duck, (
        f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
    return len(s_rows)
