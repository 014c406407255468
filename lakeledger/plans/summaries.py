"""Daily summaries of who ordered, from which the distinct customers of any period are estimated without reading orders again.

A summary is a HyperLogLog sketch of the customer numbers with an order dated on that day. Sketches of several days or drops
merge, and a number that comes again changes nothing. So lines may arrive late, twice or in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.parsing import parse_date, trimmed_or_null
from lakeledger.plans.incremental import stage_added
from lakeledger.plans.sql_rules import parse_date as sql_date
from lakeledger.sources.store import TableStore

TABLE = "daily_customers"
SKETCH_BITS = 14  # 16 KB a day at most, standard error below 1 %


def daily_sketches(landed_orders: DataFrame) -> DataFrame:
    """Per order date a sketch of its customer numbers; lines without a valid date or number don't count."""
    rows = landed_orders.select(parse_date("order_date").alias("order_date"), trimmed_or_null("customer_id").alias("customer_id"))
    return rows.dropna().groupBy("order_date").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def merged(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("order_date").agg(F.hll_union_agg("customers").alias("customers"))


def add_orders(store: TableStore, landed_orders: DataFrame) -> None:
    """Adds the lines of new drops to the stored summaries."""
    store.commit_staged([stage_added(store, daily_sketches(landed_orders), "summaries", TABLE, merged)])


def active_customers(store: TableStore, days: int = 30) -> DataFrame:
    """Per order date about how many customers ordered on it or in the ``days`` - 1 days before."""
    daily = store.read("summaries", TABLE)
    counted = daily.select(F.explode(F.sequence("order_date", F.date_add("order_date", days - 1))).alias("day"), "customers")
    dates = daily.select(F.col("order_date").alias("day")).distinct()
    return counted.join(dates, "day").groupBy(F.col("day").alias("order_date")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))


def customers_between(store: TableStore, first: str, last: str) -> int:
    """About how many customers ordered from ``first`` to ``last`` (yyyy-MM-dd, both included)."""
    period = store.read("summaries", TABLE).filter(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return period.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


# Reference SQL (DuckDB over the landed tables): the exact counts, which the estimates come close to.
ACTIVE_CUSTOMERS_SQL = f"""
WITH o AS (SELECT DISTINCT {sql_date('order_date')} AS order_date, trim(customer_id) AS customer_id FROM landed_orders
           WHERE trim(customer_id) <> '')
SELECT d.order_date, count(DISTINCT o.customer_id) AS active_customers
FROM (SELECT DISTINCT order_date FROM o WHERE order_date IS NOT NULL) d
JOIN o ON o.order_date BETWEEN d.order_date - 29 AND d.order_date GROUP BY d.order_date
"""
