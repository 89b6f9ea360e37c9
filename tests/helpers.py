"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def as_tuples(dicts, columns):
    return [tuple(norm(d[c]) for c in columns) for d in dicts]


def _sort_key(t):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in t)


def same_bag(actual, expected):
    """Equal as multisets of rows."""
    return sorted(actual, key=_sort_key) == sorted(expected, key=_sort_key)
