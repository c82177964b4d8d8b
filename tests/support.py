"""Comparison helpers for tests: DuckDB views over input folders and tolerant row matching."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet file of ``root``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, what: str = "") -> None:
    """Multiset equality of two row lists, doubles compared to ~1e-9."""
    a = sorted((tuple(r) for r in actual), key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    e = sorted((tuple(r) for r in expected), key=lambda r: _sort_key(tuple(_norm(v) for v in r)))
    assert len(a) == len(e), f"{what}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{what}: width {len(x)} vs {len(y)}"
        for u, v in zip(x, y):
            if not _close(u, v):
                raise AssertionError(f"{what}: row {i} differs: {x} != {y}")


def assert_matches_sql(df, con, sql: str, what: str = "") -> None:
    expected = con.execute(sql).fetchall()
    assert_same_rows(df.collect(), expected, what)
