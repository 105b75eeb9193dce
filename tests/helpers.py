"""Comparison of Spark results with expected frames."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _fmt(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (dt.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
        return t.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00.000000"
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_numeric_dtype(out[c].dtype) and not pd.api.types.is_bool_dtype(out[c].dtype):
            out[c] = out[c].astype("float64")
        elif str(out[c].dtype).startswith("datetime64") or out[c].dtype == object:
            out[c] = [_fmt(v) for v in out[c]]
    return out


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame({
        c: (df[c].astype(float).round(6) if df[c].dtype.kind == "f" else df[c].map(lambda v: "" if v is None else str(v)))
        for c in df.columns
    })
    order = keys.sort_values(list(keys.columns), na_position="first", kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> None:
    """Same columns in the same order and the same multiset of rows; floats
    compared with a tolerance, NULL equal to NULL."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalise(actual), normalise(expected)
    cols = list(a.columns)
    a, e = _sorted(a), _sorted(e)
    for c in cols:
        x, y = a[c], e[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {xv[~ok][:5]} != {yv[~ok][:5]}"
        else:
            xs = [None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v) for v in x]
            ys = [None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v) for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"{c}: {[xs[i] for i in bad[:5]]} != {[ys[i] for i in bad[:5]]}"
