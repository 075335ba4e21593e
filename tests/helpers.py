"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from tests.conftest import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(base_dir: str, sql: str) -> pd.DataFrame:
    return duck(base_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (pd.Timestamp, datetime.date)):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo else t
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((v is None, str(v)) for v in t)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9):
    """Same columns, same multiset of rows; floats equal to ``rel`` relative (1e-9 absolute)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    g = rows(got, cols)
    e = rows(expected, cols)
    assert len(g) == len(e), (len(g), len(e))
    g.sort(key=_key)
    e.sort(key=_key)
    for a, b in zip(g, e):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, a, b)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    assert str(x)[:19] == str(y)[:19], (c, a, b)
                else:
                    assert x == y, (c, a, b)
    if key:
        assert got.duplicated(subset=key).sum() == 0, "duplicate keys"
