"""Comparison helpers for the tests."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("t100_segments", "db1b_markets", "p12a_fuel", "p52_expenses", "scenarios")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


def _norm(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype(str)
    if s.dtype.kind == "M":
        return s.astype("datetime64[us]").astype(str)
    return s


def frames_equal(a: pd.DataFrame, b: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> list[str]:
    """Problems found comparing two frames whose rows are already in the same order."""
    problems = []
    if list(a.columns) != list(b.columns):
        return [f"columns {list(a.columns)} != {list(b.columns)}"]
    if len(a) != len(b):
        return [f"rows {len(a)} != {len(b)}"]
    for c in a.columns:
        x, y = _norm(a[c]), _norm(b[c])
        if x.dtype.kind in "fiub" and y.dtype.kind in "fiub":
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            if not np.allclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True):
                bad = ~np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
                problems.append(f"{c}: {int(bad.sum())} values differ, e.g. {xv[bad][:3]} vs {yv[bad][:3]}")
        else:
            xs = x.astype(object).where(x.notna(), None).astype(str).to_numpy()
            ys = y.astype(object).where(y.notna(), None).astype(str).to_numpy()
            if not (xs == ys).all():
                problems.append(f"{c}: {int((xs != ys).sum())} values differ, e.g. {xs[xs != ys][:3]} vs {ys[xs != ys][:3]}")
    return problems


def sorted_frame(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return df.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)


def compare_with_sql(spark_df, sql: str, root: str, keys: list[str]) -> list[str]:
    got = sorted_frame(spark_df.toPandas(), keys)
    want = sorted_frame(duck(root).execute(sql).df(), keys)
    want = want[[c for c in got.columns if c in want.columns]] if set(got.columns) == set(want.columns) else want
    return frames_equal(got, want)
