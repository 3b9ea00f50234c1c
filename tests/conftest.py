"""Shared fixtures: one local Spark session, the table folders, a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import Row, SparkSession

TABLES = ("request_feed", "request_corrections", "api_pages", "landing_files")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="requestflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("requestflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
