"""Comparing Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, type(pd.NA)) and v is pd.NA):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    cols = cols or list(expected.columns)
    a = sorted(rows_of(actual, cols), key=repr)
    e = sorted(rows_of(expected, cols), key=repr)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), f"{c}: {u} != {v} in {x} vs {y}"
            else:
                assert u == v, f"{c}: {u!r} != {v!r} in {x} vs {y}"
