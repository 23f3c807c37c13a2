"""Run reference SQL in DuckDB over the landing tables and compare with Spark results."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("gaze_samples", "recording_files", "questionnaire")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None)
    return s


def _plain(v):
    if v is np.ma.masked:
        return None
    if isinstance(v, np.ndarray):
        return _plain(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_plain(i) for i in v]
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9):
    """Same rows (by key) and the same values; doubles within a relative tolerance."""
    assert sorted(actual.columns) == sorted(expected.columns), (
        list(actual.columns),
        list(expected.columns),
    )
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key, kind="stable").reset_index(drop=True)
    e = expected[list(actual.columns)].sort_values(key, kind="stable").reset_index(drop=True)
    assert not a.duplicated(subset=key).any(), "duplicate keys in result"
    for c in a.columns:
        x, y = _norm(a[c]), _norm(e[c])
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=tol, atol=tol, equal_nan=True)
            assert ok.all(), (c, a[~ok].head(), e[~ok].head())
        else:
            xs = [_plain(v) for v in x]
            ys = [_plain(v) for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, (c, [(xs[i], ys[i]) for i in bad[:5]])
