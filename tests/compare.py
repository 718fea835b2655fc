"""Comparing a Spark result with a reference result row by row."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ("game_frames", "frame_csv_lines", "matches", "match_players", "ball_touches")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and len(out[c]) and all(isinstance(v, dt.date) for v in out[c].dropna()):
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _norm(actual).sort_values(list(keys)).reset_index(drop=True)
    e = _norm(expected).sort_values(list(keys)).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = x.astype(float).to_numpy()
            yv = y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {np.flatnonzero(~ok)[:5]} {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"{c}: rows {bad[:5]}: {[xs[i] for i in bad[:3]]} vs {[ys[i] for i in bad[:3]]}"
