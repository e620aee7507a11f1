"""Comparison helpers for tests: Spark results against DuckDB or Python answers."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("tenants", "scopes", "threads", "point_writes", "point_edits", "memory_writes",
          "message_writes", "search_requests", "request_log")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``sf_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") else text
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df[cols].iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def same_rows(a: pd.DataFrame, b: pd.DataFrame, cols: list[str], tol: float = 1e-9) -> None:
    """Assert both frames hold the same rows (any order), floats within ``tol`` relative."""
    ra, rb = rows(a, cols), rows(b, cols)
    assert len(ra) == len(rb), f"{len(ra)} rows against {len(rb)}"
    for x, y in zip(ra, rb):
        for c, u, v in zip(cols, x, y):
            numeric = (isinstance(u, (int, float)) and isinstance(v, (int, float))
                       and not isinstance(u, bool) and not isinstance(v, bool))
            if numeric or isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (c, x, y)
                assert math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol), (c, x, y)
            else:
                assert u == v, (c, x, y)
