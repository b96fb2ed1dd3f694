"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("fire_calls", "call_updates", "call_drops", "neighborhoods", "stations")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(_missing_to_none(v)) for v in rec))
    return out


def _missing_to_none(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return v
    return None if pd.isna(v) is True else v


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same(spark_df, tables_dir: str, sql: str):
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    g = sorted(rows_of(got, cols), key=_key)
    w = sorted(rows_of(want, cols), key=_key)
    assert len(g) == len(w), (len(g), len(w))
    diffs = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not diffs, diffs[:5]


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
