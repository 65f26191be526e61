"""Multiset comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import pandas as pd


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        if value == value.normalize():
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, (datetime.datetime, datetime.date)):
        if isinstance(value, datetime.datetime) and value.time() != datetime.time(0):
            return value.isoformat()
        return value.isoformat()[:10]
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), 2)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, int):
        return int(value)
    return str(value) if not isinstance(value, str) else value


def rows_of(frame: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    out = Counter()
    for rec in frame[columns].astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v if not (isinstance(v, float) and math.isnan(v)) else None, digits)
                  for v in rec)] += 1
    return out


def diff_multisets(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9,
                   limit: int = 5) -> str:
    """Empty string when equal as multisets; otherwise a short report."""
    cols = list(expected.columns)
    if list(actual.columns) != cols:
        return f"columns differ: {list(actual.columns)} vs {cols}"
    a, e = rows_of(actual, cols, digits), rows_of(expected, cols, digits)
    if a == e:
        return ""
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return (f"rows {sum(a.values())} vs {sum(e.values())}; "
            f"missing {missing}; unexpected {extra}")
