"""Order-insensitive comparison of result tables, tolerant of type spelling."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _num(x: float):
    return int(x) if float(x).is_integer() else round(float(x), 4)


def _when(x: dt.datetime):
    x = x.replace(tzinfo=None)
    return x.date().isoformat() if x.time() == dt.time(0) else x.isoformat(sep=" ")


def canon(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else _num(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, float)):
        return _num(v)
    if isinstance(v, pd.Timestamp):
        return _when(v.to_pydatetime())
    if isinstance(v, np.datetime64):
        return _when(pd.Timestamp(v).to_pydatetime())
    if isinstance(v, dt.datetime):
        return _when(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if v is pd.NA:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(canon(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None) -> None:
    columns = columns or list(want.columns)
    a, b = rows_of(got, columns), rows_of(want, columns)
    if a != b:
        extra = [r for r in a if r not in set(b)][:5]
        missing = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; unexpected {extra}; missing {missing}")
