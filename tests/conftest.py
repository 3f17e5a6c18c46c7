"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from flightscore.sources.tables import SCHEMAS, table_path

TABLES = list(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="flightscore-test-ckpt-")
    session = (SparkSession.builder.master("local[8]")
               .appName("flightscore-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(params=["merged", "spread"])
def partitions(request, spark):
    """Run a test with small partitions merged, then with every shuffle spread over all of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param == "merged")
    yield request.param
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = table_path(tables_dir, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, tol=1e-9, ordered=False):
    """Compare two results as multisets (or lists when `ordered`), doubles within `tol`."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None) == (y is None), f"{c}: {x} vs {y}\n{ra}\n{rb}"
                if x is not None:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), f"{c}: {x} vs {y}\n{ra}\n{rb}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r}\n{ra}\n{rb}"


def check_against_sql(spark, df, tables_dir, sql, tol=1e-9, ordered=False):
    cols = df.columns
    got = [tuple(r) for r in df.collect()]
    con = duck(tables_dir)
    want = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()
    assert_same_rows(got, want, cols, tol, ordered)
