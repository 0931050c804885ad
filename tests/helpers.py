"""Comparison of Spark results with DuckDB results over the same Parquet tables."""

import datetime
import math
import os

import numpy as np

import duckdb
import pandas as pd

TABLES = ["crime_records", "location_pings", "journeys", "score_requests", "safety_feedback", "area_lookups"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime.datetime) or isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) if not isinstance(x, tuple)
                 else (x is None, str(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b or str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-9, sort: bool = True):
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if sort:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
