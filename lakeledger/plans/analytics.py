"""Analytics over the current tables.

Most reports use *net sales*: curated sales whose current order is not
cancelled (a sale whose order status is unknown still counts). Money stays
decimal until a ratio is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parsing import name_key
from lakeledger.operators.ranking import count_below, nearest_rank_quantiles, row_positions
from lakeledger.operators.sequence import running_sequence
from lakeledger.plans.current import net_sales
from lakeledger.plans.sql_rules import upper_full, with_current

MONEY_SUM = "decimal(28,2)"


def _is_cancelled(c: str = "order_status") -> F.Column:
    return F.coalesce(F.col(c) == "CANCELLED", F.lit(False))


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def _zero_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


# -- revenue ----------------------------------------------------------------

def net_revenue_daily(curated: DataFrame, *also: str) -> DataFrame:
    """Per sale date (and the columns ``also``): net revenue, net sales, their discounts, and cancelled sales."""
    net = ~_is_cancelled()
    return (
        curated.filter(F.col("sale_date").isNotNull())
        .groupBy("sale_date", *also)
        .agg(
            F.coalesce(F.sum(F.when(net, F.col("final_amount"))), F.lit(0)).cast(MONEY_SUM).alias("net_revenue"),
            F.count(F.when(net, 1)).alias("sales"),
            F.coalesce(F.sum(F.when(net, F.coalesce("discount", F.lit(0)))), F.lit(0))
            .cast(MONEY_SUM).alias("total_discount"),
            F.count(F.when(~net, 1)).alias("cancelled_sales"),
        )
    )


def country_key(c: str = "country") -> F.Column:
    return name_key(c)


def revenue_by_country_month(curated: DataFrame) -> DataFrame:
    """Net revenue, sales and distinct customers per country and sale month."""
    rows = net_sales(curated).filter(
        (F.col("customer_match") == "unique") & F.col("sale_date").isNotNull()
    )
    return rows.groupBy(country_key().alias("country_key"), _month("sale_date").alias("month")).agg(
        F.sum("final_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.count("*").alias("sales"),
        F.count_distinct("customer_id").alias("customers"),
    )


def product_daily_revenue(curated: DataFrame) -> DataFrame:
    """Net revenue, units and sales per product and sale date."""
    rows = net_sales(curated).filter(F.col("sale_date").isNotNull())
    return rows.groupBy("product", "sale_date").agg(
        F.sum("final_amount").cast(MONEY_SUM).alias("net_revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count("*").alias("sales"),
    )


def rolling_7day_revenue(daily: DataFrame) -> DataFrame:
    """Every calendar day from first to last sale date, with a trailing 7-day sum.

    Each daily value is spread to the seven days it contributes to and summed
    per day, so no window needs the whole calendar in one task.
    """
    days = daily.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    contrib = daily.select(
        F.explode(F.sequence(F.col("sale_date"), F.date_add("sale_date", 6))).alias("day"),
        F.col("net_revenue").alias("v"),
        F.col("sale_date"),
    )
    summed = contrib.groupBy("day").agg(
        F.sum("v").alias("revenue_7d"),
        F.sum(F.when(F.col("day") == F.col("sale_date"), F.col("v"))).alias("net_revenue"),
    )
    out = days.join(summed, "day", "left")
    return out.select(
        "day",
        F.coalesce("net_revenue", F.lit(0)).cast(MONEY_SUM).alias("net_revenue"),
        F.coalesce("revenue_7d", F.lit(0)).cast(MONEY_SUM).alias("revenue_7d"),
        (F.coalesce("revenue_7d", F.lit(0)).cast("double") / 7).alias("avg_7d"),
    )


# -- customers ----------------------------------------------------------------

def customer_spend(curated: DataFrame, materialize: bool = False) -> DataFrame:
    """Per customer number over net sales with a sale date: recency inputs and spend.

    ``materialize`` checkpoints the result (one row per customer) into the
    cluster's checkpoint folder, for callers that scan it several times.
    """
    rows = net_sales(curated).filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    spend = rows.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("order_id").alias("frequency"),
        _zero_sum("final_amount").alias("monetary"),
    )
    return spend.checkpoint() if materialize else spend


def _score(below: str, n: F.Column) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / n)).cast("int")


def customer_rfm_segments(curated: DataFrame) -> DataFrame:
    """Recency, frequency and spend scores 1-5 per customer number.

    Scores come from exact counts of customers with a worse value, computed
    by :func:`count_below` without ranking all customers in one task.
    """
    spend = customer_spend(curated, materialize=True)
    as_of = spend.select(F.date_add(F.max("last_sale_date"), 1)).scalar()
    n = spend.select(F.count("*")).scalar()
    base = spend.select(
        "customer_id",
        F.datediff(as_of, "last_sale_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    scored = count_below(base, "recency_days", "_r", greater=True)
    scored = count_below(scored, "frequency", "_f")
    scored = count_below(scored, "monetary", "_m")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score("_r", n).alias("r_score"), _score("_f", n).alias("f_score"), _score("_m", n).alias("m_score"),
    )


def customer_revenue_concentration(curated: DataFrame) -> DataFrame:
    """Customers in tenths by spend (rank 1 = highest), with each tenth's revenue share."""
    spend = customer_spend(curated, materialize=True).select("customer_id", "monetary")
    n = spend.select(F.count("*")).scalar()
    total = spend.select(F.sum("monetary")).scalar()
    ranked = row_positions(spend, [F.col("monetary").desc(), F.col("customer_id").asc()], "r")
    decile = (F.lit(1) + F.floor(F.lit(10) * (F.col("r") - 1) / n)).cast("int")
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return (
        ranked.groupBy(decile.alias("decile"))
        .agg(F.count("*").alias("customers"), F.sum("monetary").cast(MONEY_SUM).alias("revenue"))
        .withColumn("revenue_share", share)
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Each current order with its place in the customer's history and days since the previous."""
    rows = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date"
    )
    seq = running_sequence(rows, "customer_id", "order_date", "order_id")
    return seq.select(
        "order_id", "customer_id", "order_date",
        F.col("_seq").alias("order_seq"),
        F.datediff("order_date", "_prev_date").cast("int").alias("gap_days"),
    )


def cumulative_customer_spend(curated: DataFrame) -> DataFrame:
    """Running net spend per customer number, sale by sale."""
    rows = net_sales(curated).filter(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    seq = running_sequence(
        rows.select("sale_id", "customer_id", "sale_date", "final_amount"),
        "customer_id", "sale_date", "sale_id", value_col="final_amount",
    )
    return seq.select(
        "sale_id", "customer_id", "sale_date",
        F.col("_seq").alias("sale_seq"),
        F.col("_running").cast(MONEY_SUM).alias("running_spend"),
    )


def top_products_per_country(curated: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest net revenue in each customer country."""
    rows = net_sales(curated).filter((F.col("customer_match") == "unique") & F.col("product").isNotNull())
    per = rows.groupBy(country_key().alias("country_key"), "product").agg(
        F.sum("final_amount").cast(MONEY_SUM).alias("net_revenue")
    )
    w = Window.partitionBy("country_key").orderBy(F.col("net_revenue").desc_nulls_last(), "product")
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("country_key", "rank", "product", "net_revenue")
    )


def _customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs with the customer's cohort month."""
    rows = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = rows.groupBy("customer_id", _month("order_date").alias("month")).agg(
        F.count("*").alias("orders")
    )
    w = Window.partitionBy("customer_id")
    return months.withColumn("cohort_month", F.min("month").over(w))


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, counted as active in each later month.

    Orders are first reduced to one row per (customer, month), so a window
    per customer only sees that customer's months.
    """
    cm = _customer_months(orders)
    active = cm.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count("*").alias("active_customers"))
    sizes = cm.filter(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Per cohort month, the share of customers with at least two distinct orders."""
    rows = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per = rows.groupBy("customer_id").agg(
        _month_of_min("order_date").alias("cohort_month"),
        F.count_distinct("order_id").alias("n"),
    )
    return per.groupBy("cohort_month").agg(
        F.count("*").alias("customers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def _month_of_min(c: str) -> F.Column:
    return F.trunc(F.min(c), "month")


# -- orders -------------------------------------------------------------------

def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per order month, current orders in each status."""
    s = F.col("order_status")
    known = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED"]
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            *[F.count(F.when(s == k, 1)).alias(k.lower()) for k in known],
            F.count(F.when(~F.coalesce(s.isin(known), F.lit(False)), 1)).alias("other"),
        )
    )


def cancellation_rate_by_product_month(orders: DataFrame) -> DataFrame:
    """Share of current orders cancelled per product and order month."""
    return (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy("product", _month("order_date").alias("month"))
        .agg(F.count("*").alias("orders"), F.count(F.when(_is_cancelled(), 1)).alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))
    )


def price_quantiles_by_product(orders: DataFrame) -> DataFrame:
    """Exact nearest-rank price quantiles per product."""
    q = nearest_rank_quantiles(
        orders, ["product"], "price",
        {"p25": (25, 100), "p50": (50, 100), "p75": (75, 100), "p90": (90, 100)},
    )
    return q.select(
        "product", F.col("rows").alias("orders"), F.col("min").alias("p0"),
        "p25", "p50", "p75", "p90", F.col("max").alias("p100"),
    )


def coupon_usage_summary(orders: DataFrame) -> DataFrame:
    """Per coupon code: orders, cancellations, mean price and date range."""
    code = F.trim("coupon_code")
    return (
        orders.filter(F.col("coupon_code").isNotNull() & (code != ""))
        .groupBy(code.alias("code"))
        .agg(
            F.count("*").alias("orders"),
            F.count(F.when(_is_cancelled(), 1)).alias("cancelled"),
            F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def unique_customers(customers: DataFrame) -> DataFrame:
    """Customer numbers held by exactly one current person, with that person's row."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count("*").alias("_holders"), F.max("signup_date").alias("signup_date"),
             F.max("country").alias("country"))
        .filter(F.col("_holders") == 1)
        .drop("_holders")
    )


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders dated before their (unambiguous) customer's signup date."""
    one = unique_customers(customers).select("customer_id", "signup_date").checkpoint()
    j = orders.join(one, "customer_id").filter(
        F.col("order_date").isNotNull() & F.col("signup_date").isNotNull()
        & (F.col("order_date") < F.col("signup_date"))
    )
    return j.select(
        "order_id", "customer_id", "order_date", "signup_date",
        F.datediff("signup_date", "order_date").cast("int").alias("days_before"),
    )


def discount_rate_histogram(sales: DataFrame) -> DataFrame:
    """Sales by whole percentage of discount in total, with exact integer flooring."""
    rows = sales.filter(F.col("discount").isNotNull() & (F.col("total_amount") > 0))
    d_cents = (F.col("discount") * 100).cast("long")
    t_cents = (F.col("total_amount") * 100).cast("long")
    num = d_cents * 100
    pct = ((num - F.pmod(num, t_cents)) / t_cents).cast("long").cast("int")
    return rows.groupBy(pct.alias("pct")).agg(
        F.count("*").alias("sales"), F.sum("discount").cast(MONEY_SUM).alias("amount")
    )


def multi_sale_orders(sales: DataFrame) -> DataFrame:
    """Orders that at least two current sales refer to."""
    return (
        sales.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("sales"),
            F.sum("final_amount").cast(MONEY_SUM).alias("total_final_amount"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .filter(F.col("sales") >= 2)
    )


def sales_order_reconciliation(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Current sales whose total disagrees with quantity x price of their current order."""
    j = sales.select("sale_id", "order_id", "total_amount").join(
        orders.select("order_id", "quantity", "price"), "order_id"
    )
    expected = (F.col("quantity") * F.col("price")).cast("decimal(18,2)")
    return (
        j.filter(F.col("total_amount").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull())
        .withColumn("expected_total", expected)
        .filter(F.col("total_amount") != F.col("expected_total"))
        .select(
            "sale_id", "order_id", "total_amount", "expected_total",
            (F.col("total_amount") - F.col("expected_total")).cast("decimal(18,2)").alias("difference"),
        )
    )


def customer_ltv_current(curated: DataFrame) -> DataFrame:
    """Customer value on current data: each net sale counts once."""
    rows = net_sales(curated).filter(F.col("customer_id").isNotNull())
    agg = rows.groupBy("customer_id").agg(
        _zero_sum("final_amount").alias("net_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("sales"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("product").alias("products"),
    )
    return agg.withColumn("clv", F.col("net_revenue").cast("double") / (F.col("orders") + 1))


def top_customers_current(ltv: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer numbers with the highest net revenue, ranked 1..k."""
    top = ltv.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "net_revenue", "orders", "clv"
    )


def customer_changes_daily(history: DataFrame) -> DataFrame:
    """Per load date: people seen for the first time and people whose details changed."""
    first = Window.partitionBy("customer_id", "name_key").orderBy("valid_from")
    v = history.withColumn("_first", F.row_number().over(first) == 1)
    return v.groupBy(F.col("valid_from").alias("load_date")).agg(
        F.count(F.when(F.col("_first"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("_first"), 1)).alias("changed_customers"),
    )


def sampled_product_revenue(curated: DataFrame, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Net revenue per product estimated from a reproducible Bernoulli sample.

    The population is the net sales counted in daily net revenue (those with
    a sale date). A row is kept when a hash of (seed, sale id) falls below
    ``fraction``, so the sample does not depend on partitioning and each row
    is an independent draw. The estimate scales the sample's sum by
    1 / fraction.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("sale_id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    s = net_sales(curated).filter(F.col("sale_date").isNotNull() & (u < fraction))
    return s.groupBy("product").agg(
        F.count("*").alias("sampled_rows"),
        (F.coalesce(F.sum("final_amount"), F.lit(0)).cast("double") / fraction).alias("est_revenue"),
    )


def order_fulfilment_times(landed_orders: DataFrame) -> DataFrame:
    """Per order: the first load date it was seen in each status, and days to ship and deliver.

    Statuses are trimmed and upper-cased; load dates stand for when a status
    became known. One aggregate per order id with map-side combining, so
    repeated copies of a line need no separate deduplication.
    """
    s = F.upper(F.trim("order_status"))
    day = F.to_date("load_date")
    first = {k: F.min(F.when(s == k, day)).alias(f"{k.lower()}_date")
             for k in ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")}
    per = landed_orders.groupBy("order_id").agg(*first.values()).filter(
        F.coalesce(*[F.col(f"{k.lower()}_date") for k in first]).isNotNull()
    )
    return per.select(
        "order_id", "placed_date", "shipped_date", "delivered_date", "cancelled_date",
        F.datediff("shipped_date", "placed_date").cast("int").alias("days_to_ship"),
        F.datediff("delivered_date", "placed_date").cast("int").alias("days_to_deliver"),
    )


def product_affinity(orders: DataFrame) -> DataFrame:
    """Per ordered pair of products: customers who bought both, and how much likelier buyers of one buy the other.

    Cancelled orders don't count. Customers are reduced to the set of products they bought and equal sets are
    counted first, so pairs are formed per distinct set and not per customer.
    """
    bought = orders.filter(
        F.col("customer_id").isNotNull() & F.col("product").isNotNull()
        & F.coalesce(F.col("order_status") != "CANCELLED", F.lit(True))
    )
    baskets = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product")).alias("products"))
    baskets = baskets.groupBy("products").agg(F.count("*").alias("n")).checkpoint()
    total = baskets.select(F.sum("n")).scalar()
    buyers = baskets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("customers"))
    pairs = baskets.select("products", F.explode("products").alias("product"), "n").select(
        "product", F.explode("products").alias("other_product"), "n").filter("product <> other_product")
    both = pairs.groupBy("product", "other_product").agg(F.sum("n").alias("both"))
    other = buyers.select(F.col("product").alias("other_product"), F.col("customers").alias("_other"))
    confidence = F.col("both") / F.col("customers")
    return both.join(buyers, "product").join(other, "other_product").select(
        "product", "other_product", "customers", "both", confidence.alias("confidence"),
        (confidence / (F.col("_other") / total)).alias("lift"))


def customer_churn_flags(curated: DataFrame, inactive_days: int = 90) -> DataFrame:
    """Per customer number: last net sale, days since it, lifetime net revenue and a churn flag.

    Days are counted back from the latest sale date in the data; a customer
    is churned when their last net sale is more than ``inactive_days`` before it.
    """
    spend = customer_spend(curated, materialize=True)
    latest = spend.select(F.max("last_sale_date")).scalar()
    since = F.datediff(latest, "last_sale_date").cast("int")
    return spend.select(
        "customer_id", "last_sale_date", since.alias("days_since_last_sale"),
        F.col("monetary").alias("net_revenue"), (since > inactive_days).alias("churned"),
    )


# Reference SQL (DuckDB over the landed tables) for the analytics.
NET_REVENUE_DAILY_SELECT = """
SELECT sale_date,
       CAST(coalesce(sum(final_amount) FILTER (WHERE order_status IS DISTINCT FROM 'CANCELLED'), 0)
            AS DECIMAL(28,2)) AS net_revenue,
       count(*) FILTER (WHERE order_status IS DISTINCT FROM 'CANCELLED') AS sales,
       CAST(coalesce(sum(coalesce(discount, 0)) FILTER (WHERE order_status IS DISTINCT FROM 'CANCELLED'), 0)
            AS DECIMAL(28,2)) AS total_discount,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_sales
FROM curated_sales WHERE sale_date IS NOT NULL GROUP BY sale_date
"""
NET_REVENUE_DAILY_SQL = with_current(NET_REVENUE_DAILY_SELECT)

REVENUE_BY_COUNTRY_MONTH_SQL = with_current(f"""
SELECT {upper_full("trim(country, ' ')")} AS country_key, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(sum(final_amount) AS DECIMAL(28,2)) AS net_revenue, count(*) AS sales,
       count(DISTINCT customer_id) AS customers
FROM net_sales WHERE customer_match = 'unique' AND sale_date IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_DAILY_REVENUE_SQL = with_current("""
SELECT product, sale_date, CAST(sum(final_amount) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sales
FROM net_sales WHERE sale_date IS NOT NULL GROUP BY 1, 2
""")

ROLLING_7DAY_REVENUE_SQL = with_current(f"""
, daily AS ({NET_REVENUE_DAILY_SELECT}),
days AS (SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS day
         FROM daily)
SELECT d.day, CAST(coalesce(x.net_revenue, 0) AS DECIMAL(28,2)) AS net_revenue,
       CAST(coalesce((SELECT sum(net_revenue) FROM daily y
                      WHERE y.sale_date BETWEEN d.day - INTERVAL 6 DAY AND d.day), 0) AS DECIMAL(28,2))
         AS revenue_7d,
       CAST(coalesce((SELECT sum(net_revenue) FROM daily y
                      WHERE y.sale_date BETWEEN d.day - INTERVAL 6 DAY AND d.day), 0) AS DOUBLE) / 7 AS avg_7d
FROM days d LEFT JOIN daily x ON x.sale_date = d.day
""")

SPEND_CTE = """
spend AS (
  SELECT customer_id, max(sale_date) AS last_sale_date, count(DISTINCT order_id) AS frequency,
         CAST(coalesce(sum(final_amount), 0) AS DECIMAL(28,2)) AS monetary
  FROM net_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY customer_id)
"""

CUSTOMER_RFM_SEGMENTS_SQL = with_current(f"""
, {SPEND_CTE.strip()},
base AS (
  SELECT customer_id,
         CAST(date_diff('day', last_sale_date, (SELECT max(last_sale_date) FROM spend) + 1) AS INTEGER)
           AS recency_days, frequency, monetary,
         count(*) OVER () AS n
  FROM spend)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 - count(*) OVER (PARTITION BY recency_days)) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM base
""")

CUSTOMER_REVENUE_CONCENTRATION_SQL = with_current(f"""
, {SPEND_CTE.strip()},
ranked AS (
  SELECT monetary, row_number() OVER (ORDER BY monetary DESC, customer_id ASC) AS r,
         count(*) OVER () AS n, sum(monetary) OVER () AS total
  FROM spend)
SELECT CAST(1 + floor(10 * (r - 1) / n) AS INTEGER) AS decile, count(*) AS customers,
       CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN any_value(total) <> 0 THEN CAST(sum(monetary) AS DOUBLE) / CAST(any_value(total) AS DOUBLE) END
         AS revenue_share
FROM ranked GROUP BY 1
""")

CUSTOMER_ORDER_GAPS_SQL = with_current("""
SELECT order_id, customer_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(date_diff('day', lag(order_date) OVER w, order_date) AS INTEGER) AS gap_days
FROM orders_current WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
""")

CUMULATIVE_CUSTOMER_SPEND_SQL = with_current("""
SELECT sale_id, customer_id, sale_date, CAST(row_number() OVER w AS INTEGER) AS sale_seq,
       CAST(sum(final_amount) OVER w AS DECIMAL(28,2)) AS running_spend
FROM net_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY sale_date, sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

TOP_PRODUCTS_PER_COUNTRY_SQL = with_current(f"""
SELECT country_key, rank, product, net_revenue FROM (
  SELECT country_key, product, net_revenue,
         CAST(row_number() OVER (PARTITION BY country_key ORDER BY net_revenue DESC NULLS LAST, product)
              AS INTEGER) AS rank
  FROM (SELECT {upper_full("trim(country, ' ')")} AS country_key, product,
               CAST(sum(final_amount) AS DECIMAL(28,2)) AS net_revenue
        FROM net_sales WHERE customer_match = 'unique' AND product IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
""")

MONTHLY_COHORT_RETENTION_SQL = with_current("""
, o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
        FROM orders_current WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM o GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, o.month) AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT o.customer_id) / any_value(s.cohort_size) AS retention
FROM o JOIN c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
""")

REPEAT_PURCHASE_RATE_SQL = with_current("""
, per AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
                 count(DISTINCT order_id) AS n
          FROM orders_current WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM per GROUP BY cohort_month
""")

ORDER_STATUS_FUNNEL_SQL = with_current("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'PLACED') AS placed,
       count(*) FILTER (WHERE order_status = 'SHIPPED') AS shipped,
       count(*) FILTER (WHERE order_status = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE order_status IS NULL
                        OR order_status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED')) AS other
FROM orders_current WHERE order_date IS NOT NULL GROUP BY 1
""")

CANCELLATION_RATE_BY_PRODUCT_MONTH_SQL = with_current("""
SELECT product, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE order_status = 'CANCELLED') / count(*) AS cancel_rate
FROM orders_current WHERE order_date IS NOT NULL GROUP BY 1, 2
""")

PRICE_QUANTILES_BY_PRODUCT_SQL = with_current("""
, r AS (SELECT product, price, row_number() OVER (PARTITION BY product ORDER BY price) AS pos,
               count(*) OVER (PARTITION BY product) AS n
        FROM orders_current WHERE price IS NOT NULL)
SELECT product, any_value(n) AS orders, min(price) AS p0,
       min(price) FILTER (WHERE pos = greatest(1, CAST(ceil(n * 25 / 100.0) AS BIGINT))) AS p25,
       min(price) FILTER (WHERE pos = greatest(1, CAST(ceil(n * 50 / 100.0) AS BIGINT))) AS p50,
       min(price) FILTER (WHERE pos = greatest(1, CAST(ceil(n * 75 / 100.0) AS BIGINT))) AS p75,
       min(price) FILTER (WHERE pos = greatest(1, CAST(ceil(n * 90 / 100.0) AS BIGINT))) AS p90,
       max(price) AS p100
FROM r GROUP BY product
""")

COUPON_USAGE_SUMMARY_SQL = with_current("""
SELECT trim(coupon_code, ' ') AS code, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM orders_current WHERE coupon_code IS NOT NULL AND trim(coupon_code, ' ') <> '' GROUP BY 1
""")

PRODUCT_AFFINITY_SQL = with_current("""
, b AS (SELECT DISTINCT customer_id, product FROM orders_current
        WHERE customer_id IS NOT NULL AND product IS NOT NULL AND order_status IS DISTINCT FROM 'CANCELLED'),
c AS (SELECT product, count(*) AS customers FROM b GROUP BY 1)
SELECT x.product, y.product AS other_product, any_value(c.customers) AS customers, count(*) AS both,
       count(*) / any_value(c.customers) AS confidence,
       count(*) / any_value(c.customers) / (any_value(o.customers) / (SELECT count(DISTINCT customer_id) FROM b)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product <> y.product
JOIN c ON c.product = x.product JOIN c o ON o.product = y.product GROUP BY 1, 2
""")

ORDERS_BEFORE_SIGNUP_SQL = with_current("""
, one AS (SELECT customer_id, any_value(signup_date) AS signup_date FROM customers_current
          GROUP BY customer_id HAVING count(*) = 1)
SELECT o.order_id, o.customer_id, o.order_date, one.signup_date,
       CAST(date_diff('day', o.order_date, one.signup_date) AS INTEGER) AS days_before
FROM orders_current o JOIN one USING (customer_id)
WHERE o.order_date < one.signup_date
""")

DISCOUNT_RATE_HISTOGRAM_SQL = with_current("""
SELECT CAST(floor(discount * 100 / total_amount) AS INTEGER) AS pct, count(*) AS sales,
       CAST(sum(discount) AS DECIMAL(28,2)) AS amount
FROM sales_current WHERE discount IS NOT NULL AND total_amount > 0 GROUP BY 1
""")

MULTI_SALE_ORDERS_SQL = with_current("""
SELECT order_id, count(*) AS sales, CAST(sum(final_amount) AS DECIMAL(28,2)) AS total_final_amount,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM sales_current WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
""")

SALES_ORDER_RECONCILIATION_SQL = with_current("""
SELECT s.sale_id, s.order_id, s.total_amount, CAST(o.quantity * o.price AS DECIMAL(18,2)) AS expected_total,
       CAST(s.total_amount - o.quantity * o.price AS DECIMAL(18,2)) AS difference
FROM sales_current s JOIN orders_current o USING (order_id)
WHERE s.total_amount IS NOT NULL AND o.quantity IS NOT NULL AND o.price IS NOT NULL
  AND s.total_amount <> o.quantity * o.price
""")

CUSTOMER_LTV_CURRENT_SELECT = """
SELECT customer_id, CAST(coalesce(sum(final_amount), 0) AS DECIMAL(28,2)) AS net_revenue,
       count(DISTINCT order_id) AS orders, count(*) AS sales, min(sale_date) AS first_sale_date,
       max(sale_date) AS last_sale_date, count(DISTINCT product) AS products,
       CAST(coalesce(sum(final_amount), 0) AS DOUBLE) / (count(DISTINCT order_id) + 1) AS clv
FROM net_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
CUSTOMER_LTV_CURRENT_SQL = with_current(CUSTOMER_LTV_CURRENT_SELECT)

TOP_CUSTOMERS_CURRENT_SQL = with_current(f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, net_revenue, orders, clv
FROM ({CUSTOMER_LTV_CURRENT_SELECT}) ORDER BY net_revenue DESC, customer_id LIMIT 20
""")

CUSTOMER_CHANGES_DAILY_SQL = with_current("""
, h AS (
  SELECT customer_id, name_key, CAST(load_date AS DATE) AS valid_from,
         row_number() OVER (PARTITION BY customer_id, name_key ORDER BY load_date, source_file, line_no) = 1
           AS first_version
  FROM (
    SELECT *, row_number() OVER w = 1
              OR NOT (email IS NOT DISTINCT FROM lag(email) OVER w
                      AND country IS NOT DISTINCT FROM lag(country) OVER w
                      AND signup_date IS NOT DISTINCT FROM lag(signup_date) OVER w) AS starts
    FROM ck2 WINDOW w AS (PARTITION BY customer_id, name_key ORDER BY load_date, source_file, line_no))
  WHERE starts)
SELECT valid_from AS load_date, count(*) FILTER (WHERE first_version) AS new_customers,
       count(*) FILTER (WHERE NOT first_version) AS changed_customers
FROM h GROUP BY valid_from
""")

ORDER_FULFILMENT_TIMES_SQL = """
WITH per AS (
  SELECT order_id,
         min(CAST(load_date AS DATE)) FILTER (WHERE upper(trim(order_status, ' ')) = 'PLACED') AS placed_date,
         min(CAST(load_date AS DATE)) FILTER (WHERE upper(trim(order_status, ' ')) = 'SHIPPED') AS shipped_date,
         min(CAST(load_date AS DATE)) FILTER (WHERE upper(trim(order_status, ' ')) = 'DELIVERED') AS delivered_date,
         min(CAST(load_date AS DATE)) FILTER (WHERE upper(trim(order_status, ' ')) = 'CANCELLED') AS cancelled_date
  FROM landed_orders GROUP BY order_id)
SELECT order_id, placed_date, shipped_date, delivered_date, cancelled_date,
       CAST(date_diff('day', placed_date, shipped_date) AS INTEGER) AS days_to_ship,
       CAST(date_diff('day', placed_date, delivered_date) AS INTEGER) AS days_to_deliver
FROM per
WHERE coalesce(placed_date, shipped_date, delivered_date, cancelled_date) IS NOT NULL
"""

CUSTOMER_CHURN_FLAGS_SQL = with_current(f"""
, {SPEND_CTE.strip()}
SELECT customer_id, last_sale_date,
       CAST(date_diff('day', last_sale_date, (SELECT max(last_sale_date) FROM spend)) AS INTEGER)
         AS days_since_last_sale,
       monetary AS net_revenue,
       date_diff('day', last_sale_date, (SELECT max(last_sale_date) FROM spend)) > 90 AS churned
FROM spend
""")
