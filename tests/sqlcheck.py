"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "workbooks", "feature_points", "cost_curves", "segment_rules",
          "run_requests", "lineitem", "orders", "events", "customer"]


def run_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        # DuckDB hands dates to pandas as midnight timestamps
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    """Sort key: integers exactly, other numbers to 12 significant digits (so
    last-bit differences between engines do not reorder rows)."""
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v), ""))
        elif isinstance(v, int):
            out.append((1, v, ""))
        elif isinstance(v, (float, Decimal)):
            out.append((1, float(f"{float(v):.12g}"), ""))
        else:
            out.append((2, 0, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    cols = list(df.columns)
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key), cols


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)):
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=0.0 if rel == 0 else 1e-12)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, rel: float = float(__import__("os").environ.get("SQLCHECK_REL", "0"))) -> None:
    got = spark_df.toPandas()
    want = run_duckdb(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g_rows, _ = rows_of(got)
    w_rows, cols = rows_of(want)
    assert len(g_rows) == len(w_rows), f"{len(g_rows)} rows, expected {len(w_rows)}"
    for i, (g, w) in enumerate(zip(g_rows, w_rows)):
        for c, a, b in zip(cols, g, w):
            assert _same(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"
