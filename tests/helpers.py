"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trip_points", "trip_labels", "driver_profile", "vehicle_info",
          "vehicle_assignments", "area_context", "score_feed")


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _plain(v):
    """Missing -> None; calendar dates -> Timestamps, so both engines' dates compare."""
    if _missing(v):
        return None
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            keys[c] = s.astype(float).round(6).fillna(-1e300)
        else:
            keys[c] = s.astype(str)
    return keys


def assert_same_rows(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9,
                     check_dtype_names: bool = True):
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got = got.iloc[_sort_key(got).sort_values(list(got.columns)).index].reset_index(drop=True)
    exp = exp.iloc[_sort_key(exp).sort_values(list(exp.columns)).index].reset_index(drop=True)
    for c in got.columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_numeric_dtype(g) and pd.api.types.is_numeric_dtype(e) \
                and not pd.api.types.is_bool_dtype(g):
            gv, ev = g.astype(float).to_numpy(), e.astype(float).to_numpy()
            both_nan = np.isnan(gv) & np.isnan(ev)
            close = np.isclose(gv, ev, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n" \
                f"{got.iloc[bad[:5]]}\n{exp.iloc[bad[:5]]}"
        else:
            gl = [None if _missing(v) else v for v in g]
            el = [None if _missing(v) else v for v in e]
            gl = [bool(v) if isinstance(v, (np.bool_,)) else v for v in gl]
            el = [bool(v) if isinstance(v, (np.bool_,)) else v for v in el]
            mism = [i for i, (a, b) in enumerate(zip(gl, el)) if a != b]
            assert not mism, f"column {c}: {len(mism)} mismatches, e.g. {gl[mism[0]]!r} != {el[mism[0]]!r}"
