"""Gold tables on a hand-sized fixture with fan-out, orphans, NULL groups and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeledger.plans import silver

D = dt.date


@pytest.fixture(scope="module")
def silver_sales(spark):
    # Two customers share number 2 (fan-out), one customer has no number,
    # order o4 names an unknown customer, o5 has no sale and sale o9 no order.
    customers = spark.createDataFrame(
        [("1", "Ann Lee"), ("2", "Bo Chan"), ("2", "Cy Diaz"), (None, "No Key"), ("4", "Di Eze")],
        "customer_id string, name string",
    ).selectExpr("customer_id", "name", "'a@example.com' AS email", "'X' AS country",
                 "'2024-01-01' AS signup_date", "'2024-02-01' AS load_date", "'f' AS source_file")
    orders = spark.createDataFrame(
        [("o1", "1", "2024-01-05", "Laptop", "2", "1000.00"), ("o2", "1", "2024-01-15", "Phone", "1", "500.00"),
         ("o3", "2", "2024-01-05", "Phone", "3", "200.00"), ("o4", "9", "2024-01-20", "Tablet", "1", "300.00"),
         ("o5", "1", "2024-01-25", "Monitor", "1", "150.00")],
        "order_id string, customer_id string, order_date string, product string, quantity string, price string",
    ).selectExpr("*", "'PLACED' AS order_status", "CAST(NULL AS string) AS coupon_code")
    sales = spark.createDataFrame(
        [("o1", "100.00"), ("o2", None), ("o3", "60.00"), ("o4", "0.00"), ("o9", "5.00")],
        "order_id string, discount string",
    ).selectExpr("concat('s-', order_id) AS sale_id", "order_id", "'2024-02-01' AS sale_date",
                 "'1.00' AS total_amount", "discount", "'0.00' AS tax", "'1.00' AS final_amount")
    c = silver.silver_customers(customers)
    o = silver.silver_orders(orders, c)
    return silver.silver_sales(sales, o)


def test_silver_counts(silver_sales):
    assert silver_sales.count() == 6
