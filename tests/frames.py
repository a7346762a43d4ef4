"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("instruments", "daily_bars", "quote_lines", "dividends", "splits", "peer_links", "index_levels",
          "official_bars")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_freeze)
    return out


def _freeze(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_freeze(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v)
    return v


def _is_null(v) -> bool:
    return (v is None or v is pd.NA or v is pd.NaT
            or (isinstance(v, (float, np.floating)) and math.isnan(v)))


def _value_key(v) -> str:
    """Text that sorts equal values of either engine's types together."""
    if _is_null(v):
        return "~"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        if f.is_integer() and abs(f) < 1e15:
            return str(int(f))
        return f"{f:.5e}"
    return str(v)


def _close(a, b, rtol, atol) -> bool:
    if _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return abs(float(a) - float(b)) <= atol + rtol * abs(float(b))
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return pd.Timestamp(a) == pd.Timestamp(b) if hasattr(a, "year") else a == b


def frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6,
                 atol: float = 1e-9) -> tuple[bool, str]:
    """Order-free comparison with float tolerance. Returns (ok, message)."""
    if list(actual.columns) != list(expected.columns):
        return False, f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return False, f"row counts differ: {len(actual)} vs {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    keys = list(a.columns)

    def sort_key(df: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(index=df.index)
        for c in keys:
            out[c] = df[c].map(_value_key)
        return out

    a = a.iloc[sort_key(a).sort_values(keys, kind="stable").index].reset_index(drop=True)
    e = e.iloc[sort_key(e).sort_values(keys, kind="stable").index].reset_index(drop=True)
    for c in keys:
        av, ev = a[c].tolist(), e[c].tolist()
        for i, (x, y) in enumerate(zip(av, ev)):
            if not _close(x, y, rtol, atol):
                return False, f"row {i} column {c}: {x!r} vs {y!r}"
    return True, "ok"
