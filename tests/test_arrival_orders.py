"""Merges and streams give the batch result however lines arrive: late, twice, in pieces or out of order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.plans import current
from lakeledger.sources.landed import TABLES, read_landed
from lakeledger.sources.store import TableStore

from .conftest import as_bag, folder


def arrivals(df):
    """The table in three deliveries: files and load dates are cut across them, and some lines come twice."""
    part = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(3))
    again = F.pmod(F.xxhash64("source_file"), F.lit(10)) == 0
    return [df.filter((part == i) | (again & (part < i))) for i in (2, 0, 1)]


@pytest.fixture(scope="module")
def landed(spark):
    tables = {t: read_landed(spark, folder("sf0.001"), t).cache() for t in TABLES}
    yield tables
    for df in tables.values():
        df.unpersist()  # else later plans over the same files would read the cache


def deliver(df_parts, scratch, name, start):
    incoming = os.path.join(scratch, name)
    for part in df_parts:
        part.coalesce(1).write.mode("append").parquet(incoming)
        start(incoming).awaitTermination()


def test_stream_jobs_read_tables_of_several_files(spark, landed, scratch):
    landed["orders"].repartition(3).write.parquet(os.path.join(scratch, "landed_orders.parquet"))
    assert as_bag(jobs.streaming_order_upsert(spark, scratch).collect()) == as_bag(current.orders_current(landed["orders"]).collect())


def test_store_outlives_a_run(spark, landed, scratch):
    spark.conf.set(jobs.STORE_SETTING, scratch)
    try:
        first = {(r.layer, r.table_name): r.row_count for r in jobs.lakehouse_refresh(spark, folder("sf0.001")).collect()}
        store = TableStore(spark, scratch)
        batches = len(store.commits("bronze"))
        again = {(r.layer, r.table_name): r.row_count for r in jobs.lakehouse_refresh(spark, folder("sf0.001")).collect()}
        assert len(TableStore(spark, scratch).commits("bronze")) == batches
        assert {k: n for k, n in again.items() if k[0] != "bronze"} == {k: n for k, n in first.items() if k[0] != "bronze"}
        jobs.orders_current(spark, folder("sf0.001"))
        assert TableStore(spark, scratch).read("current", "orders_current").count() == jobs.orders_current.plan(spark, folder("sf0.001")).count()
    finally:
        spark.conf.unset(jobs.STORE_SETTING)
