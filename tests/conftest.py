"""Shared fixtures: a local Spark session, source folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["cust_drops", "product_drops", "order_drops", "region_drops", "order_feed", "sheet_lines", "sheet_updates"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_dir("sf0.01")


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalized(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def duck_rows(source_dir: str, query: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(query).fetchall()


def assert_same_rows(df, source_dir: str, query: str, digits: int = 6):
    """The DataFrame holds exactly the rows the DuckDB statement returns, in any order.

    Doubles are compared after rounding to ``digits`` places.
    """
    got = normalized(df.collect(), digits)
    want = normalized(duck_rows(source_dir, query), digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
