"""Shared fixtures: one local Spark session, table folders, DuckDB views, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
import uuid

import pytest

os.environ.setdefault("TZ", "UTC")
time.tzset()

TABLES = ("purchase_lines", "feed_lines", "order_stream", "lineitem", "orders", "part")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    # The shared state folder comes from the cluster's settings; a local test
    # run without one gets a fresh scratch folder.
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-state-"))
    session.sparkContext.setLogLevel("ERROR")
    # Each test session keeps its job state in its own sub-folder.
    session.conf.set("tillroll.state.namespace", f"tests-{uuid.uuid4().hex[:12]}")
    yield session


@pytest.fixture(scope="session")
def folders():
    root = data_root()
    found = {name: f"{root}/{name}" for name in ("sf0.001", "sf0.01", "sf0.1")}
    # A small copy of the tables with nulls, repeated rows and repeated keys.
    if os.path.isdir(f"{root}/odd"):
        found["odd"] = f"{root}/odd"
    return found


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return str(v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a) or isinstance(b, float) and math.isnan(b):
            return isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, columns=None, rel=1e-9):
    """Equal row multisets, floats compared with tolerance; columns in the same order."""
    a = sorted((tuple(_canon(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_canon(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i} differs:\n  spark  {x}\n  sql    {y}"


def compare_with_sql(df, con, sql, rel=1e-9):
    expected = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns], (
        df.columns,
        expected.columns,
    )
    assert_same_rows(df.collect(), expected.fetchall(), rel=rel)
