"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 9))
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, folder: str) -> tuple[bool, str]:
    """Same column names and the same rows (as a multiset) in Spark and DuckDB."""
    cols, expected = duckdb_rows(sql, folder)
    got = df.collect()
    if list(df.columns) != cols:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    a, b = multiset(got), multiset(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (f"rows differ: spark {len(got)} sql {len(expected)}; only in spark {only_spark}; "
                   f"only in sql {only_sql}")
