"""Helpers to compare a Spark result with DuckDB reference SQL over the same inputs."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

STAGING_TABLES = ("music_info", "listening_history", "music_csv")


def data_dir(scale: str) -> str:
    """Folder of one data-set size, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in STAGING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        value = pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    if hasattr(value, "item"):
        return value.item()
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "",
                  round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False):
    """Same columns, and the same rows (as a multiset unless ``ordered``)."""
    assert list(spark_df.columns) == list(expected.columns), (
        f"columns differ: {list(spark_df.columns)} vs {list(expected.columns)}")
    got, want = _rows(spark_df), _rows(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {i} differs:\n{g}\n{w}"
