"""Shared fixtures: a local Spark session, data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import sys

import numpy as np
import pandas as pd
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ("books", "readers", "book_ratings", "content_books", "book_vectors", "rec_requests", "api_log", "result_cache")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from folio.session import get_session

    s = get_session("local[4]", app_name="folio-tests", shuffle_partitions=8, driver_memory="4g")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if v is pd.NA:
        return None
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, folder: str, tol: float = 1e-6):
    """Compare a Spark result with a DuckDB query as multisets of rows (floats to 6 places)."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    cols = list(spark_df.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    mismatches = []
    for x, y in zip(a, b):
        if x != y:
            same = len(x) == len(y) and all(
                (p == q) or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= tol * max(1.0, abs(q)))
                for p, q in zip(x, y)
            )
            if not same:
                mismatches.append((x, y))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
