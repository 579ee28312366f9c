"""Comparison helpers shared by the tests."""

from __future__ import annotations

from collections import Counter
import datetime
from decimal import Decimal

import duckdb

TABLES = ("store_apps", "app_reviews", "export_lines", "flight_stats")


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    con.close()
    return cols, rows


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark: {only_a}\nonly oracle: {only_b}"
