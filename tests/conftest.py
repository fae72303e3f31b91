"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from feedscope.session import build_session

TABLES = ["feed_actions", "message_actions", "experiments", "notifications", "alert_rules",
          "alert_rule_uses"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="feedscope-tests-"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    import datetime as dt

    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "__int__") and not isinstance(value, (bool, str, dt.date)):
        return int(value)
    return value


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def assert_same_rows(spark_df, expected_rows) -> None:
    got = normalize(spark_df.collect())
    want = normalize(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def write_tables(spark, tables: dict) -> str:
    """Write small made-up tables (name -> list of row tuples) as a data folder for jobs."""
    from feedscope.sources.schemas import SCHEMAS

    folder = tempfile.mkdtemp(prefix="feedscope-data-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def utc(text: str):
    import datetime as dt

    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
