"""Current tables: one deduplicated, typed row per business entity.

Orders land once per status they reach, customers land again when their
email or country changes and sales can be re-sent. These jobs collapse the
landed history into the row that is current under an explicit precedence,
so downstream analytics count each order, sale and person once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parsing import (
    name_key,
    normalize_product,
    exact_date,
    parse_date,
    parse_int,
    parse_money,
    status_rank,
    trimmed_or_null,
)
from lakeledger.operators.latest import winner_per_key
from lakeledger.plans.sql_rules import with_current
from lakeledger.sources.landed import distinct_lines, with_data_columns

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "product", "quantity", "price", "order_status",
    "coupon_code", "versions", "first_load_date", "last_load_date",
]


def typed_order_lines(landed_orders: DataFrame) -> DataFrame:
    """Landed order rows with the current-table normalisation applied."""
    o = with_data_columns(landed_orders, "orders")
    return o.select(
        "order_id",
        trimmed_or_null("customer_id").alias("customer_id"),
        parse_date("order_date").alias("order_date"),
        normalize_product("product").alias("product"),
        parse_int("quantity").alias("quantity"),
        parse_money("price").alias("price"),
        F.upper(F.trim("order_status")).alias("order_status"),
        "coupon_code",
        status_rank("order_status").alias("status_rank"),
        "load_date", "source_file", "line_no",
    )


PRECEDENCE = ["_rank", "_load_date", "_source_file", "_line_no"]


def order_state(landed_orders: DataFrame) -> DataFrame:
    """Current order rows plus the precedence of the winning line.

    The precedence columns let a later merge decide whether an incoming line
    beats the stored one without re-reading history.
    """
    lines = (
        distinct_lines(typed_order_lines(landed_orders), by=["order_id"])
        .withColumns({"_rank": F.col("status_rank"), "_load_date": F.col("load_date"),
                      "_source_file": F.col("source_file"), "_line_no": F.col("line_no")})
    )
    cur = winner_per_key(
        lines,
        ["order_id"],
        PRECEDENCE,
        ["customer_id", "order_date", "product", "quantity", "price", "order_status", "coupon_code",
         *PRECEDENCE],
        extra=[
            F.count("*").alias("versions"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        ],
    )
    return cur.select(*ORDER_COLUMNS, *PRECEDENCE)


def orders_current(landed_orders: DataFrame) -> DataFrame:
    """One row per order id, from its most advanced landed version.

    Precedence: highest status rank, then latest load date, greatest source
    file, greatest line. ``versions`` counts distinct landed lines. The input
    is hash-partitioned by order id once; deduplicating the lines and picking
    the winner both reuse that partitioning, so the job shuffles once.
    """
    return order_state(landed_orders).select(ORDER_COLUMNS)


CUSTOMER_COLUMNS = [
    "customer_id", "name_key", "name", "email", "country", "signup_date", "versions",
    "first_load_date", "last_load_date",
]


def keyed_customer_lines(landed_customers: DataFrame) -> DataFrame:
    """Distinct customer lines with a number and a name, normalised, keyed by person."""
    c = landed_customers.select(
        trimmed_or_null("customer_id").alias("customer_id"),
        name_key("name").alias("name_key"),
        F.trim("name").alias("name"),
        F.lower(F.trim("email")).alias("email"),
        F.trim("country").alias("country"),
        exact_date("signup_date").alias("signup_date"),
        "load_date", "source_file", "line_no",
    )
    return distinct_lines(
        c.filter(F.col("customer_id").isNotNull() & (F.col("name_key") != "")), by=["customer_id", "name_key"]
    )


def customers_current(landed_customers: DataFrame) -> DataFrame:
    """One row per (customer number, name key), from the latest landed line."""
    cur = winner_per_key(
        keyed_customer_lines(landed_customers),
        ["customer_id", "name_key"],
        ["load_date", "source_file", "line_no"],
        ["name", "email", "country", "signup_date"],
        extra=[
            F.count("*").alias("versions"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        ],
    )
    return cur.select(CUSTOMER_COLUMNS)


SALE_COLUMNS = [
    "sale_id", "order_id", "sale_date", "total_amount", "discount", "tax", "final_amount", "load_date",
]


def sales_current(landed_sales: DataFrame) -> DataFrame:
    """One typed row per sale id, from its first landed line.

    Precedence: earliest load date, then smallest source file and line. The
    choice is a ``min_by`` aggregate, so repeated copies need no separate pass.
    """
    cur = winner_per_key(
        landed_sales,
        ["sale_id"],
        ["load_date", "source_file", "line_no"],
        ["order_id", "sale_date", "total_amount", "discount", "tax", "final_amount", "load_date"],
        latest=False,
    )
    return cur.select(
        "sale_id",
        "order_id",
        parse_date("sale_date").alias("sale_date"),
        *[parse_money(c).alias(c) for c in ("total_amount", "discount", "tax", "final_amount")],
        "load_date",
    )


def customer_match(customers: DataFrame) -> DataFrame:
    """Per customer number: how many current persons hold it and, if one, its country."""
    return customers.groupBy("customer_id").agg(
        F.count("*").alias("holders"),
        F.max("country").alias("_country"),
    ).select(
        "customer_id",
        F.when(F.col("holders") == 1, "unique").otherwise("shared").alias("customer_match"),
        F.when(F.col("holders") == 1, F.col("_country")).alias("country"),
    )


CURATED_COLUMNS = [
    "sale_id", "order_id", "sale_date", "final_amount", "discount", "customer_id", "order_date",
    "product", "quantity", "price", "order_status", "country", "customer_match",
]


def curated_sales(sales: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each current sale with its current order and, when unambiguous, its customer.

    Both lookups are to tables with one row per key, so no sale is
    multiplied. The customer lookup is keyed by customer number. It is checkpointed, so that both
    sides of its join come straight from a shuffle: only then does adaptive execution split hot numbers (house accounts).
    """
    o = orders.select(
        "order_id", "customer_id", "order_date", "product", "quantity", "price", "order_status"
    )
    joined = sales.join(o, "order_id", "left")
    m = customer_match(customers).checkpoint()
    out = joined.join(m, "customer_id", "left")
    return out.select(
        *[c for c in CURATED_COLUMNS if c != "customer_match"],
        F.coalesce("customer_match", F.lit("none")).alias("customer_match"),
    )


def net_sales(curated: DataFrame) -> DataFrame:
    """Curated sales whose order is not cancelled (unknown status counts as sold)."""
    return curated.filter(~F.coalesce(F.col("order_status") == "CANCELLED", F.lit(False)))


def _same(a: list[F.Column], b: list[F.Column]) -> F.Column:
    out = F.lit(True)
    for x, y in zip(a, b):
        out = out & x.eqNullSafe(y)
    return out


def customer_history(landed_customers: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Type-2 history of each person's email, country and signup date.

    Lines of a key are ordered by load date, file and line; a new version
    starts where the attributes differ from the previous line (NULL equals
    NULL). ``valid_to`` is the next version's start. ``only`` restricts the result to its persons.

    The ordering is split by day so that a person with a very large number
    of lines is not one task: windows over (key, load date) find the
    changes inside each day, and a window over each key's days (one row per
    day) compares each day's first line with the previous day's last line
    and finds where the next version starts.
    """
    key = ["customer_id", "name_key"]
    attrs = ["email", "country", "signup_date"]
    lines = keyed_customer_lines(landed_customers)
    if only is not None:
        lines = lines.join(only, key, "left_semi")
    day = Window.partitionBy(*key, "load_date").orderBy("source_file", "line_no")
    after = day.rowsBetween(1, Window.unboundedFollowing)
    inner = lines.select(
        *key, *attrs, "load_date", "source_file", "line_no",
        (F.row_number().over(day) == 1).alias("_first"),
        ((F.row_number().over(day) > 1) & ~_same([F.col(a) for a in attrs],
                                                  [F.lag(a).over(day) for a in attrs])).alias("_inner_start"),
    )
    order = F.struct("source_file", "line_no")
    days = inner.groupBy(*key, "load_date").agg(
        F.min_by(F.struct(*attrs), order).alias("_head"),
        F.max_by(F.struct(*attrs), order).alias("_tail"),
        F.max(F.col("_inner_start").cast("int")).alias("_has_inner"),
    )
    per_key = Window.partitionBy(*key).orderBy("load_date")
    prev_tail = F.lag("_tail").over(per_key)
    days = days.withColumn(
        "_head_start",
        prev_tail.isNull() | ~_same([F.col(f"_head.{a}") for a in attrs], [prev_tail[a] for a in attrs]),
    ).withColumn("_has_start", F.col("_head_start") | (F.col("_has_inner") == 1))
    later = per_key.rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn(
        "_next_day", F.first(F.when(F.col("_has_start"), F.col("load_date")), ignorenulls=True).over(later)
    ).select(*key, "load_date", "_head_start", "_next_day")
    starts = inner.join(days, [*key, "load_date"]).filter(
        (F.col("_first") & F.col("_head_start")) | F.col("_inner_start")
    )
    more_today = F.max(F.lit(1)).over(after).isNotNull()
    valid_to = F.when(more_today, F.to_date("load_date")).otherwise(F.to_date("_next_day"))
    return starts.select(
        *key, *attrs, F.to_date("load_date").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


# Reference SQL (DuckDB over the landed tables) for the current tables.
ORDERS_CURRENT_SQL = with_current("""
SELECT order_id, customer_id, order_date, product, quantity, price, order_status, coupon_code,
       versions, first_load_date, last_load_date FROM orders_current
""")
CUSTOMERS_CURRENT_SQL = with_current("SELECT * FROM customers_current")
SALES_CURRENT_SQL = with_current("SELECT * FROM sales_current")
CURATED_SALES_SQL = with_current("SELECT * FROM curated_sales")
CUSTOMER_HISTORY_SQL = with_current("""
SELECT customer_id, name_key, email, country, signup_date, CAST(load_date AS DATE) AS valid_from,
       lead(CAST(load_date AS DATE)) OVER v AS valid_to,
       lead(line_no) OVER v IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER w = 1
            OR NOT (email IS NOT DISTINCT FROM lag(email) OVER w
                    AND country IS NOT DISTINCT FROM lag(country) OVER w
                    AND signup_date IS NOT DISTINCT FROM lag(signup_date) OVER w) AS starts
  FROM ck2 WINDOW w AS (PARTITION BY customer_id, name_key ORDER BY load_date, source_file, line_no)
) WHERE starts
WINDOW v AS (PARTITION BY customer_id, name_key ORDER BY load_date, source_file, line_no)
""")


def customer_identity_clusters(landed_customers: DataFrame) -> DataFrame:
    """Groups landed customer lines that belong to one person.

    Lines are linked when their normalised emails are equal and non-empty,
    or when both their customer number and name key are equal and non-empty;
    clusters are the connected components of these links. ``cluster_id`` is
    the smallest member key ``source_file#line_no`` (compared as text).
    """
    from lakeledger.operators.components import connected_components

    lines = distinct_lines(landed_customers.select(
        "source_file", "line_no",
        F.concat_ws("#", "source_file", F.col("line_no").cast("string")).alias("node"),
        F.lower(F.trim("email")).alias("email"),
        F.trim("customer_id").alias("cid"),
        F.upper(F.trim("name")).alias("nk"),
    ))
    email_key = F.when(F.col("email") != "", F.concat(F.lit("e:"), F.col("email")))
    person_key = F.when(
        (F.col("cid") != "") & (F.col("nk") != ""), F.concat(F.lit("p:"), F.col("cid"), F.lit("\u0000"), F.col("nk"))
    )
    edges = lines.select("node", F.explode(F.array(email_key, person_key)).alias("key"))
    comp = connected_components(edges, "node", "key")
    sized = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (
        lines.select("source_file", "line_no", "node")
        .join(comp, "node")
        .join(sized, "component")
        .select("source_file", "line_no", F.col("component").alias("cluster_id"), "cluster_size")
    )

