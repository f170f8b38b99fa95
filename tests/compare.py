"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["legacy_lines", "invoice_lines", "recommend_requests", "risk_requests", "segment_names"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_equal(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    """Assert two lists of rows hold the same multiset, floats compared loosely."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"column counts differ at row {i}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, f"row {i} col {j}: {u!r} vs {v!r}"
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_), f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
