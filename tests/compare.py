"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd


def _normalise(frame: pd.DataFrame, json_columns: tuple[str, ...]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(frame)))
    for c in frame.columns:
        s = frame[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and c in json_columns:
            s = s.map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
        elif s.dtype == object:
            s = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
            s = s.map(_as_date_time)
            present = [v for v in s if v is not None]
            if present and all(isinstance(v, dt.date) for v in present):
                s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
        out[c] = s
    return out


def _as_date_time(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _sort(frame: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=frame.index)
    for i, c in enumerate(frame.columns):
        col = frame[c]
        if pd.api.types.is_float_dtype(col):
            keys[i] = col.round(6).fillna(np.inf)
        elif pd.api.types.is_datetime64_any_dtype(col):
            keys[i] = col.fillna(pd.Timestamp.max)
        else:
            keys[i] = col.astype(str)
    order = keys.sort_values(list(keys.columns), kind="mergesort").index
    return frame.loc[order].reset_index(drop=True)


def assert_frames_equal(got: pd.DataFrame, exp: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got, exp = _sort(got), _sort(exp)
    for c in got.columns:
        a, b = got[c], exp[c]
        numeric = pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b)
        if numeric and not pd.api.types.is_bool_dtype(a):
            av, bv = a.to_numpy(dtype=float), b.to_numpy(dtype=float)
            ok = np.isclose(av, bv, rtol=rel, atol=rel, equal_nan=True)
        elif pd.api.types.is_datetime64_any_dtype(a) and pd.api.types.is_datetime64_any_dtype(b):
            ok = ((a == b) | (a.isna() & b.isna())).to_numpy()
        elif all(isinstance(v, (str, bool, np.bool_, type(None))) for v in a) and all(
            isinstance(v, (str, bool, np.bool_, type(None))) for v in b
        ):
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        else:
            ok = np.array([_same(x, y) for x, y in zip(a, b)], dtype=bool)
        if not ok.all():
            i = int(np.flatnonzero(~ok)[0])
            raise AssertionError(
                f"column {c}: {(~ok).sum()} differ; first {a.iloc[i]!r} != {b.iloc[i]!r}\n{got.iloc[i]}\n{exp.iloc[i]}"
            )


def _missing(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))


def _same(x, y) -> bool:
    if _missing(x) or _missing(y):
        return _missing(x) and _missing(y)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        return bool(np.isclose(float(x), float(y), rtol=1e-9, atol=1e-9))
    return x == y


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def duck_frame(con, sql: str, columns: list[str]) -> pd.DataFrame:
    frame = con.execute(sql).df()
    missing = [c for c in columns if c not in frame.columns]
    assert not missing, f"reference lacks {missing}"
    return frame[columns]


def assert_same(spark_df, con, sql: str, rel: float = 1e-9, json_columns: tuple[str, ...] = ()) -> int:
    """Spark rows equal DuckDB rows as multisets (floats within ``rel``)."""
    columns = spark_df.columns
    got = _normalise(spark_frame(spark_df), json_columns)
    exp = _normalise(duck_frame(con, sql, columns), json_columns)
    assert_frames_equal(got, exp, rel)
    return len(got)
