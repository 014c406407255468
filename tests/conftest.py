"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
LANDED_VIEWS = ["landed_customers", "landed_orders", "landed_sales", "drop_files"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lakeledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder_path}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", round(v, 9))
    if isinstance(v, Decimal):
        return ("num", round(float(v), 9))
    if hasattr(v, "tzinfo") and hasattr(v, "hour"):
        return ("ts", v.replace(tzinfo=None).isoformat())
    return ("v", v)


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, sql_rows, sql_columns):
    assert spark_df.columns == sql_columns
    got, want = as_bag(spark_df.collect()), as_bag(sql_rows)
    only_spark = list((got - want).elements())[:5]
    only_sql = list((want - got).elements())[:5]
    assert not only_spark and not only_sql, f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
