"""Silver layer: typed, cleaned and joined tables.

Text from bronze is typed with the shared parsing rules; a value that does
not parse becomes NULL and is reported with its file and line. Orders are
left-joined to every customer row with the same customer number and sales to
every order row with the same order id, exactly as the numbers are written
(case and spaces matter), so repeated numbers multiply rows by design.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.parsing import exact_date, parse_date, parse_int, parse_money
from lakeledger.plans.sql_rules import parse_date as sql_date
from lakeledger.plans.sql_rules import parse_int as sql_int
from lakeledger.plans.sql_rules import parse_money as sql_money
from lakeledger.plans.sql_rules import with_silver
from lakeledger.sources.store import TableStore

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "country", "signup_date", "load_date", "source_file"]
ORDER_COLUMNS = [
    "customer_id", "order_id", "order_date", "product", "quantity", "price", "order_status",
    "coupon_code", "customer_name", "customer_email", "country", "signup_date",
]
SALE_COLUMNS = [
    "order_id", "sale_id", "sale_date", "total_amount", "discount", "tax", "final_amount",
    "customer_id", "order_date", "product", "quantity", "price", "order_status", "coupon_code",
    "customer_name", "customer_email", "country", "signup_date",
]

# Columns each table types, with the parser that types them.
TYPED = {
    "customers": {"signup_date": exact_date},
    "orders": {"quantity": parse_int, "price": parse_money, "order_date": parse_date},
    "sales": {
        "sale_date": parse_date,
        "total_amount": parse_money,
        "discount": parse_money,
        "tax": parse_money,
        "final_amount": parse_money,
    },
}


def typed(bronze: DataFrame, table: str) -> DataFrame:
    return bronze.withColumns({c: fn(F.col(c)) for c, fn in TYPED[table].items() if c in bronze.columns})


def silver_customers(bronze_customers: DataFrame) -> DataFrame:
    """Customer rows with a number; names upper-cased (not trimmed), dates typed."""
    return (
        typed(bronze_customers.filter(F.col("customer_id").isNotNull()), "customers")
        .withColumn("name", F.upper("name"))
        .select(CUSTOMER_COLUMNS)
    )


def silver_orders(bronze_orders: DataFrame, customers: DataFrame, how: str = "left", more: tuple[str, ...] = ()) -> DataFrame:
    """Typed orders, each joined to every silver customer row with its number; with ``inner``, only those that have one.

    ``more`` names further columns of the customer rows to keep.
    """
    orders = typed(bronze_orders, "orders").select(
        "customer_id", "order_id", "order_date", "product", "quantity", "price",
        "order_status", "coupon_code",
    )
    people = customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        "country",
        "signup_date",
        *more,
    )
    return orders.join(people, "customer_id", how).select(*ORDER_COLUMNS, *more)


def silver_sales(bronze_sales: DataFrame, orders: DataFrame, how: str = "left", more: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales, each joined to every silver order row with its order id; with ``inner``, only those that have one.

    ``more`` names further columns of the order rows to keep.
    """
    sales = typed(bronze_sales, "sales").select(
        "order_id", "sale_id", "sale_date", "total_amount", "discount", "tax", "final_amount"
    )
    return sales.join(orders, "order_id", how).select(*SALE_COLUMNS, *more)


def typing_failures(bronze: DataFrame, table: str) -> DataFrame:
    """Values that were present as text but became NULL when typed.

    One row per (source_file, line_no, column_name) with the raw text.
    """
    bad = {c: F.col(c).isNotNull() & fn(F.col(c)).isNull() for c, fn in TYPED[table].items()}
    checks = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), b.alias("bad")) for c, b in bad.items()]
    return (
        bronze.filter(functools.reduce(operator.or_, bad.values()))  # few lines are left to explode
        .select("source_file", "line_no", F.explode(F.array(*checks)).alias("v"))
        .filter("v.bad")
        .select(
            F.lit(table).alias("table_name"), "source_file", "line_no",
            "v.column_name", "v.raw_value",
        )
    )


def silver_refresh(store: TableStore, bronze: dict[str, DataFrame],
                   run_id: str | None = None) -> list[tuple]:
    """Rebuilds the three silver tables and the typing-failure side table.

    All four are written as staged versions and committed together, so
    readers see either the previous silver layer or the new one, and a
    failed run leaves every previous table readable. Orders are built from
    the customers just written and sales from the orders just written, so
    each parent is computed once. Returns ``(table_name, row_count, bad_values)``.
    """
    failures = None
    for t in ("customers", "orders", "sales"):
        f = typing_failures(bronze[t], t)
        failures = f if failures is None else failures.unionByName(f)
    staged_failures = store.stage(failures, "silver", "typing_failures")
    bad = {
        r.table_name: r.n
        for r in store.read_staged(staged_failures).groupBy("table_name").agg(F.count("*").alias("n")).collect()
    }
    customers = store.stage(silver_customers(bronze["customers"]), "silver", "customers")
    orders = store.stage(silver_orders(bronze["orders"], store.read_staged(customers)), "silver", "orders")
    sales = store.stage(silver_sales(bronze["sales"], store.read_staged(orders)), "silver", "sales")
    store.commit_staged([staged_failures, customers, orders, sales], run_id)
    return [
        ("customers", customers.rows, bad.get("customers", 0)),
        ("orders", orders.rows, bad.get("orders", 0)),
        ("sales", sales.rows, bad.get("sales", 0)),
    ]


# Reference SQL (DuckDB over the landed tables) for the three silver tables.
SILVER_CUSTOMERS_SQL = with_silver("SELECT * FROM silver_customers")
SILVER_ORDERS_SQL = with_silver("SELECT * FROM silver_orders")
SILVER_SALES_SQL = with_silver("SELECT * FROM silver_sales")


def _failure_branch(table: str, column: str, rule) -> str:
    return (f"SELECT '{table}' AS table_name, source_file, line_no, '{column}' AS column_name, "
            f"{column} AS raw_value FROM (SELECT DISTINCT ON (source_file, line_no) * FROM landed_{table}) "
            f"WHERE {column} IS NOT NULL AND {rule(column)} IS NULL")


# Reference SQL: the values that fail typing on entering silver, by file and line.
SILVER_TYPING_FAILURES_SQL = "\nUNION ALL\n".join(
    _failure_branch(t, c, {"signup_date": sql_date, "order_date": sql_date, "sale_date": sql_date,
                           "quantity": sql_int}.get(c, sql_money))
    for t, cols in (("customers", ["signup_date"]), ("orders", ["quantity", "price", "order_date"]),
                    ("sales", ["sale_date", "total_amount", "discount", "tax", "final_amount"]))
    for c in cols
)
