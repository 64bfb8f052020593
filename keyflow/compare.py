"""Compare a Spark result with reference rows as multisets.

Used by the test suite; kept in the library so any user can check a job
against their own reference query.
"""

from __future__ import annotations

import datetime

import pandas as pd


def _norm(v):
    """One cell as a plain Python value: every kind of missing value (None,
    NaN, pandas NA, NaT) becomes None, integral floats become ints (a nullable
    integer column may arrive as float), other floats are rounded, dates become
    timestamps at midnight."""
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except Exception:
            return v
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    return v


def canonical_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of ``df`` restricted to ``columns``, normalised and sorted."""
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def multiset_diff(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str], show: int = 5) -> str | None:
    """``None`` when the two frames hold the same rows (any order), else a
    short description of the difference."""
    a = canonical_rows(actual, columns)
    e = canonical_rows(expected, columns)
    if a == e:
        return None
    from collections import Counter

    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:show]
    missing = list((ce - ca).elements())[:show]
    return f"rows {len(a)} vs expected {len(e)}; unexpected {extra}; missing {missing}"
