"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["series_catalog", "chunk_index", "chunk_payloads", "gen_readings", "load_readings",
          "price_readings", "export_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _key(row, idx):
    return tuple((0, "") if row[i] is None else (1, str(row[i])) for i in idx)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y:
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, con, sql, keys=None, rel=1e-9, abs_tol=1e-6):
    """Assert that a Spark DataFrame and a DuckDB statement hold the same rows."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    assert dcols == cols, f"columns differ:\n{cols}\n{dcols}"
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    got.sort(key=lambda r: _key(r, idx))
    want.sort(key=lambda r: _key(r, idx))
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
