"""Comparison of Spark results with DuckDB results of the expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["readings", "variable_specs", "predictions", "raw_log_lines", "training_log_lines"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
        return v.date()
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = _rows(got), _rows(want)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (ra, rb)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert str(x) == str(y), (ra, rb)
