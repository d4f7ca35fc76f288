"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "customer_feed", "txns", "sales_feed", "sales_dt_feed", "bid_feed", "contact_feed",
    "fixed_width_feed", "db_customer",
]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _coarse(v):
    if v[0] == "f":
        return ("f", round(v[1], 2))
    if v[0] == "l":
        return ("l", tuple(_coarse(x) for x in v[1]))
    return v


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalize(rows) -> list[tuple]:
    keyed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(keyed, key=lambda r: tuple(_coarse(v) for v in r))


def _same(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def compare(spark_df, root: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal (floats within a relative 1e-9), else a short description."""
    s_rows = [tuple(r) for r in spark_df.collect()]
    cols, d_rows = duckdb_rows(root, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in s_rows]
        b = [tuple(_norm(v) for v in r) for r in d_rows]
        return None if _same(a, b) else "order or values differ"
    a, b = normalize(s_rows), normalize(d_rows)
    if _same(a, b):
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    return f"rows differ: spark {len(a)} duckdb {len(b)}; only spark {only_s}; only duckdb {only_d}"
