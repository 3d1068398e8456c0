"""Helpers shared by the tests: data folders and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

RAW_TABLES = ("invoice_lines", "product_catalog", "customer_master", "customer_updates", "price_updates")


def data_dir(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (sf0.001, sf0.01, odd...)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if hasattr(v, "__float__") and not isinstance(v, (str, dt.date)):
        return ("f", float(v))
    return ("s", str(v))


def _key(row):
    # Floats are rounded for sorting only; equality uses a tolerance below.
    return tuple((k, round(x, 4)) if k == "f" and isinstance(x, float) else (k, str(x)) for k, x in row)


def _close(a, b, rel=1e-7, absolute=1e-6):
    if a[0] == "f" and b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=absolute)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, absolute) for x, y in zip(a[1], b[1]))
    if {a[0], b[0]} == {"i", "f"}:
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=absolute)
    return a == b


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, rel=1e-7):
    """Multiset equality with a float tolerance; rows are tuples or Rows."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), (
            f"first difference:\n  got      {x}\n  expected {y}"
        )
