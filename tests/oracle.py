"""Run reference SQL in DuckDB and compare results order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_payments",
    "raw_feedback",
    "raw_users",
    "raw_sellers",
    "raw_products",
    "raw_sessions",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b) or math.isnan(a) or math.isnan(b):
            return repr(a) == repr(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _rounded_key(row):
    out = []
    for v in row:
        if isinstance(v, float) and not (math.isinf(v) or math.isnan(v)):
            out.append((1, repr(round(v, 6))))
        else:
            out.append(_key([v])[0])
    return tuple(out)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Same multiset of rows; floats compared with a tight tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_rounded_key)
    e = sorted(expected, key=_rounded_key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        assert all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
