"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB comparison helper.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the ``TEST_DATA_DIR`` environment
variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
from collections import Counter

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("athlete_events", "entry_files", "archive_entry_files", "titles", "title_docs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tallyspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tallyspark-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="tallyspark-test-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(source: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_close_rows(df, source: str, sql: str, rel_tol: float):
    """Like assert_same_rows, but float columns may differ by ``rel_tol`` relative (iterative results)."""
    names, expected = duckdb_rows(source, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    is_float = [isinstance(v, float) for v in (expected[0] if expected else ())]

    def key(row):
        return tuple(_norm(v) for v, f in zip(row, is_float) if not f)

    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert key(g) == key(e), (g, e)
        for gv, ev, f in zip(g, e, is_float):
            if f:
                assert abs(gv - ev) <= rel_tol * abs(ev), (g, e)


def assert_same_rows(df, source: str, sql: str, columns=None):
    """The Spark result equals the DuckDB query as a multiset of rows, column names included."""
    names, expected = duckdb_rows(source, sql)
    assert df.columns == names, (df.columns, names)
    got = normalise_rows(df.collect())
    want = normalise_rows(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
