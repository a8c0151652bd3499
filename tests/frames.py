"""Comparison of a Spark result with expected rows, as multisets."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _micros(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return float((v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return float((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1))
                     // dt.timedelta(microseconds=1))
    return v


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v))


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    """Canonical values: times and dates as UTC epoch microseconds, arrays as
    text, missing values as None (NaN stays NaN for floats)."""
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
            vals = [None if pd.isna(v) else float(v.value // 1000) if hasattr(v, "value")
                    else float(v) for v in s]
        else:
            vals = []
            for v in s.astype(object):
                if v is pd.NA or v is pd.NaT or v is None:
                    vals.append(None)
                elif isinstance(v, (list, tuple, np.ndarray)):
                    vals.append("|".join(map(str, list(v))))
                elif isinstance(v, (dt.date, dt.datetime)):
                    vals.append(_micros(v))
                elif isinstance(v, (bool, np.bool_)):
                    vals.append(bool(v))
                elif isinstance(v, (np.integer,)):
                    vals.append(int(v))
                elif isinstance(v, (np.floating,)):
                    vals.append(float(v))
                else:
                    vals.append(v)
        out[c] = pd.Series(vals, dtype=object)
    return out


def _sort_key(v):
    if _missing(v):
        return (0, "")
    if isinstance(v, float) and np.isnan(v):
        return (0, "")
    if isinstance(v, (int, float, np.integer, np.floating)) and not isinstance(v, bool):
        return (1, float(v))
    return (2, str(v))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                        atol: float = 1e-9, key: list[str] | None = None) -> None:
    """Same columns and the same multiset of rows; floats within tolerance.

    In numeric columns NULL and NaN compare equal: Spark's conversion to
    pandas renders both as NaN.
    """
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    cols = key or list(a.columns)
    a = a.iloc[sorted(range(len(a)), key=lambda i: [_sort_key(a.at[i, c]) for c in cols])]
    e = e.iloc[sorted(range(len(e)), key=lambda i: [_sort_key(e.at[i, c]) for c in cols])]
    a, e = a.reset_index(drop=True), e.reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        numeric = all(v is None or isinstance(v, (int, float, np.integer, np.floating))
                      and not isinstance(v, bool) for v in list(x) + list(y))
        if numeric:
            xf = np.array([np.nan if v is None else float(v) for v in x], dtype=float)
            yf = np.array([np.nan if v is None else float(v) for v in y], dtype=float)
            same = np.isclose(xf, yf, rtol=rtol, atol=atol, equal_nan=True)
            same |= (np.isinf(xf) & np.isinf(yf) & (np.sign(xf) == np.sign(yf)))
            bad = np.where(~same)[0]
            assert len(bad) == 0, (f"column {c}: {len(bad)} mismatches, e.g. rows "
                                   f"{a.iloc[bad[:3]].to_dict('records')} vs "
                                   f"{e.iloc[bad[:3]].to_dict('records')}")
        else:
            xs = [None if v is None or (isinstance(v, float) and np.isnan(v)) else v for v in x]
            ys = [None if v is None or (isinstance(v, float) and np.isnan(v)) else v for v in y]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, (f"column {c}: {len(bad)} mismatches, e.g. "
                             f"{[(xs[i], ys[i]) for i in bad[:3]]}")
