"""Shared fixtures: one local session, the test-table folders, and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tarmac.session import OUTPUT_DIR_KEY, build_session

TABLES = ["flight_records", "airports", "tz_polygons", "event_messages", "landed_lines",
          "prediction_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(app="tarmac-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="tarmac-tests-")
    session.conf.set(OUTPUT_DIR_KEY, scratch + "/out")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duckdb_frame(data_dir: str, sql: str):
    """Run DuckDB SQL with every input table registered as a view; return a pandas frame."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import datetime
    import pandas as pd
    if v is None:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v).tz_localize(None) if getattr(pd.Timestamp(v), "tz", None)
                   else pd.Timestamp(v))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if str(type(v)).endswith("NaTType'>"):
        return None
    return v


def rows_of(df) -> list[tuple]:
    """Rows as tuples of plain values, sorted, for order-free comparison."""
    import pandas as pd
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else _norm(x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, not isinstance(x, (int, float)),
                                            x if isinstance(x, (int, float)) else str(x))
                                           for x in r))


def assert_same_rows(spark_df, duck_df, rel: float = 1e-9):
    """Spark and DuckDB results hold the same rows (any order, floats within tolerance)."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows_of(left), rows_of(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                    and not isinstance(x, bool) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                assert str(x) == str(y), (ra, rb)
