"""Comparison of a Spark result with an expected pandas frame."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _norm_frame(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object and len(s) and all(isinstance(v, dt.date) or v is None for v in s):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                     rtol: float = 1e-9, atol: float = 1e-9):
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    actual = _norm_frame(actual[list(expected.columns)])
    expected = _norm_frame(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if keys:
        assert not actual.duplicated(keys).any(), "duplicate keys in result"
        actual = actual.sort_values(keys).reset_index(drop=True)
        expected = expected.sort_values(keys).reset_index(drop=True)
    for c in expected.columns:
        a, e = actual[c].tolist(), expected[c].tolist()
        for i, (x, y) in enumerate(zip(a, e)):
            _assert_close(x, y, rtol, atol, f"column {c} row {i} (key {actual.loc[i, keys].tolist() if keys else i})")


def _is_missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA


def _assert_close(x, y, rtol, atol, where):
    if isinstance(x, (list, tuple, np.ndarray)) or isinstance(y, (list, tuple, np.ndarray)):
        if _is_missing(x) or _is_missing(y):
            assert _is_missing(x) and _is_missing(y), f"{where}: {x!r} != {y!r}"
            return
        assert len(x) == len(y), f"{where}: lengths {len(x)} != {len(y)}"
        for xi, yi in zip(x, y):
            _assert_close(xi, yi, rtol, atol, where)
        return
    if _is_missing(x) or _is_missing(y):
        # pandas shows a null of a numeric column as NaN, so NaN and null are not told apart here.
        assert _is_missing(x) and _is_missing(y), f"{where}: {x!r} != {y!r}"
        return
    if isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
        assert math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=atol), f"{where}: {x!r} != {y!r}"
        return
    if isinstance(x, (bool, np.bool_)) or isinstance(y, (bool, np.bool_)):
        assert bool(x) == bool(y), f"{where}: {x!r} != {y!r}"
        return
    assert x == y, f"{where}: {x!r} != {y!r}"
