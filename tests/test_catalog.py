"""Stored tables read by name: contents, failed refreshes, changed columns and later sessions."""

from __future__ import annotations

import os

import pytest

from lakeledger import jobs
from lakeledger.plans import bronze, silver
from lakeledger.sources.store import TableStore

from .conftest import as_bag, duck, folder

SQL = {
    ("silver", "customers"): silver.SILVER_CUSTOMERS_SQL, ("silver", "orders"): silver.SILVER_ORDERS_SQL,
    ("silver", "sales"): silver.SILVER_SALES_SQL,
    
    ("bronze", "orders"): bronze.BRONZE_BACKFILL_SQL,
}
TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def test_data_dictionary_matches_sql(spark):
    src = folder("odd")
    found = {}
    for r in jobs.lakehouse_catalog(spark, src).orderBy("position").collect():
        found.setdefault((r.layer, r.table_name), []).append((r.column_name, r.data_type, r.row_count))
        assert r.position == len(found[r.layer, r.table_name])
    assert len(found) == 10
    con = duck(src)
    for table, sql in SQL.items():
        rows = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        columns = con.execute(f"DESCRIBE {sql}").fetchall()
        assert found[table] == [(c[0], TYPES.get(c[1], c[1].lower()), rows) for c in columns]


def test_silver_jobs_commit_their_typing_report(spark, scratch):
    src = folder("odd")
    spark.conf.set(jobs.STORE_SETTING, scratch)
    try:
        for job in (jobs.silver_customers, jobs.silver_orders, jobs.silver_sales, jobs.silver_orders):
            job(spark, src)
    finally:
        spark.conf.unset(jobs.STORE_SETTING)
    store = TableStore(spark, scratch)
    want = duck(src).execute(silver.SILVER_TYPING_FAILURES_SQL).fetchall()
    assert want and as_bag(store.read("silver", "typing_failures").collect()) == as_bag(want)
    assert [c.table_name for c in store.commits("silver")] == [n for t in ("customers", "orders", "sales", "orders") for n in (t, "typing_failures")]
