"""Refresh and export laws: partial failures, reruns, late files and partition replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.plans import bronze
from lakeledger.sources.landed import read_landed
from lakeledger.sources.store import TableStore

from .conftest import as_bag, folder


def landed(spark, src, until=None):
    out = {t: read_landed(spark, src, t) for t in ("customers", "orders", "sales")}
    return out if until is None else {t: df.filter(F.col("load_date") <= until) for t, df in out.items()}


def gold_tables(store):
    return {t: as_bag(store.read("gold", t).collect())
            for t in ("customer_ltv", "product_performance", "daily_sales_summary", "high_value_customers")}


def test_bronze_refresh_stops_at_the_missing_table(spark, scratch):
    src = folder("sf0.001")
    land = landed(spark, src)
    store = TableStore(spark, scratch)
    day = jobs._latest_common_date(land)
    bronze.bronze_refresh(store, land, day)
    before = {t: store.read("bronze", t).count() for t in ("orders", "sales")}
    other = sorted(r.load_date for r in land["customers"].select("load_date").distinct().collect())[0]
    broken = dict(land, orders=land["orders"].filter(F.col("load_date") != other))
    with pytest.raises(FileNotFoundError):
        bronze.bronze_refresh(store, broken, other)
    assert store.read("bronze", "customers").select("load_date").distinct().first()[0] == other
    assert {t: store.read("bronze", t).count() for t in ("orders", "sales")} == before


def test_backfill_resumes_after_a_failed_batch(spark, scratch):
    orders = read_landed(spark, folder("sf0.001"), "orders")
    dates = sorted(r.load_date for r in orders.select("load_date").distinct().collect())
    cut = dates[len(dates) // 2]
    # Rows after the cut make the job fail, as a crash part-way through would.
    poisoned = orders.withColumn("order_id", F.when(F.col("load_date") <= cut, F.col("order_id"))
                                 .otherwise(F.raise_error(F.lit("simulated failure"))))
    store = TableStore(spark, scratch)
    with pytest.raises(Exception, match="simulated failure"):
        bronze.bronze_backfill(store, poisoned, "orders", dates_per_batch=40)
    done = bronze.read_history(store, "orders").count()
    assert 0 < done < orders.select("source_file", "line_no").distinct().count()
    bronze.bronze_backfill(store, orders, "orders", dates_per_batch=40)
    hist = bronze.read_history(store, "orders")
    assert hist.count() == orders.select("source_file", "line_no").distinct().count()
    assert hist.select("source_file", "line_no").distinct().count() == hist.count()
