"""Order-insensitive comparison of job results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, cols) -> Counter:
    out = Counter()
    for rec in df[cols].itertuples(index=False, name=None):
        out[tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) and x is not pd.NA
                  else None for x in rec)] += 1
    return out


def diff(expected: pd.DataFrame, got: pd.DataFrame, cols=None, limit: int = 10):
    """Rows only in expected and only in got, as two lists (empty when equal)."""
    cols = list(cols or got.columns)
    e, g = rows_of(expected, cols), rows_of(got, cols)
    return list((e - g).elements())[:limit], list((g - e).elements())[:limit]
