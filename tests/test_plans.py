"""Physical plans: pushdown, pruning, shuffle counts, no cartesian products and no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lakeledger import jobs

from .conftest import folder


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def tree(text: str) -> str:
    """The operator tree at the top of a formatted plan."""
    return text.split("\n\n")[0]


def scans(text: str, table: str) -> list[str]:
    """Detail blocks of the Parquet scans of ``table``."""
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


@pytest.fixture(scope="module")
def small():
    return folder("sf0.001")


def test_null_filter_reaches_the_scan(spark, small):
    text = plan_text(jobs.silver_customers.plan(spark, small))
    assert any("PushedFilters: [IsNotNull(customer_id)]" in b for b in scans(text, "landed_customers"))


def test_gold_reads_only_the_columns_it_needs(spark, small):
    text = plan_text(jobs.customer_ltv.plan(spark, small))
    sales_scans = scans(text, "landed_sales")
    assert sales_scans
    for b in sales_scans:
        schema = re.search(r"ReadSchema: (struct<[^\n]*>)", b).group(1)
        for unused in ("tax", "total_amount", "final_amount", "sale_date"):
            assert f"{unused}:" not in schema


def test_current_orders_shuffle_once(spark, small):
    assert tree(plan_text(jobs.orders_current.plan(spark, small))).count("Exchange") == 1


def test_top_customers_is_a_top_k(spark, small):
    assert "TakeOrderedAndProject" in tree(plan_text(jobs.high_value_customers.plan(spark, small)))


PLAN_JOBS = [
    "silver_sales", "customer_ltv", "product_performance", "daily_sales_summary", "curated_sales",
    "net_revenue_daily", "revenue_by_country_month", "rolling_7day_revenue", "customer_rfm_segments",
    "customer_order_gaps", "cumulative_customer_spend", "top_products_per_country", "monthly_cohort_retention",
    "price_quantiles_by_product", "customer_revenue_concentration", "quarantine_orders", "null_profile",
    "orphan_orders", "shared_customer_ids", "landing_file_audit", "approx_heavy_customers",
    "approx_price_quantiles", "late_data_restatement", "customer_history", "orders_before_signup",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_cartesian_product_and_no_python(spark, small, name):
    text = tree(plan_text(getattr(jobs, name)(spark, small)))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
               "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in text
