"""A customer number holding a third of all orders is split across tasks in the silver join."""

from __future__ import annotations

import contextlib
import io
import random

from lakeledger.plans import bronze, current, silver

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4096",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def conf(spark, settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_customer_is_split_in_the_join(spark):
    rnd = random.Random(3)
    # Made-up orders: customer 1000 (a house account held by two people) places a third of them.
    orders = [
        (f"o{i}", "1000" if i % 3 == 0 else str(rnd.randint(2000, 3999)), "2026-01-01", "Phone", "1", "10.00",
         "PLACED", None, "2026-01-01", f"f{i % 50}", i)
        for i in range(30000)
    ]
    customers = [("1000", "House A", "a@x.org", "NL", "2026-01-01", "2026-01-01", "c"),
                 ("1000", "House B", "b@x.org", "NL", "2026-01-01", "2026-01-01", "c")]
    customers += [(str(i), f"P{i}", f"p{i}@x.org", "NL", "2026-01-01", "2026-01-01", "c") for i in range(2000, 4000)]
    o = spark.createDataFrame(orders, "order_id string, customer_id string, order_date string, product string, "
                              "quantity string, price string, order_status string, coupon_code string, "
                              "load_date string, source_file string, line_no int").repartition(16)
    c = spark.createDataFrame(customers, "customer_id string, name string, email string, country string, "
                              "signup_date string, load_date string, source_file string")
    with conf(spark, SETTINGS):
        joined = silver.silver_orders(o, silver.silver_customers(c))
        assert len(joined.collect()) == 40000
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            joined.explain()
    plan = buf.getvalue()
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan


def test_hot_keys_are_split_in_the_curated_and_silver_joins(spark):
    """Made-up rows: one customer number has a third of the orders, one order id a third of the sales."""
    day = "2026-01-01"
    orders = [(f"o{i}", "1000" if i % 3 == 0 else str(2000 + i % 1999), day, "Phone", "1", "10.00", "PLACED", None, day, f"f{i % 50}", i)
              for i in range(30000)]
    sales = [(f"s{i}", "o1" if i % 3 == 0 else f"o{i}", day, "10", "0", "1", "11", day, f"g{i % 50}", i) for i in range(30000)]
    customers = [(n, f"P{n}", "p@x.org", "NL", day, day, "c", int(n)) for n in ["1000", *map(str, range(2000, 4000))]]
    lineage = "load_date string, source_file string, line_no int"
    o = spark.createDataFrame(orders, "order_id string, customer_id string, order_date string, product string, quantity string, "
                              f"price string, order_status string, coupon_code string, {lineage}").repartition(16)
    s = spark.createDataFrame(sales, "sale_id string, order_id string, sale_date string, total_amount string, discount string, "
                              f"tax string, final_amount string, {lineage}").repartition(16)
    c = spark.createDataFrame(customers, f"customer_id string, name string, email string, country string, signup_date string, {lineage}")
    with conf(spark, SETTINGS):
        curated = current.curated_sales(current.sales_current(s), current.orders_current(o), current.customers_current(c))
        silver_sales = silver.silver_sales(bronze.history_rows(s, "sales"), silver.silver_orders(
            bronze.history_rows(o, "orders"), silver.silver_customers(c)))
        for df in (curated, silver_sales):
            assert len(df.collect()) == 30000
            buf = io.StringIO()
            with contextlib.redirect_stdout(buf):
                df.explain()
            assert "SortMergeJoin(skew=true)" in buf.getvalue()
