"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables is taken
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "payment_types",
          "file_fetches", "product_docs", "player_profiles", "documents", "benchmark",
          "help_articles", "help_questions", "help_judgments"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("tripflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tripflow-tests-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def odd_dir(data_root: str) -> str | None:
    """The copy of the tables with NULLs, repeated rows and repeated keys, if present."""
    for candidate in (os.path.join(data_root, "odd"),
                      os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).hex()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(spark_df, duck_rows):
    got = rows_of(spark_df)
    want = sorted((tuple(norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(got) == len(want)
    assert got == want
