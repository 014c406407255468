"""Data-quality reports over the landed drops and the file manifest.

These jobs never change data; they say which files are incomplete, which
values fail typing, which keys dangle and how late rows arrive, so that the
loads downstream can be trusted or quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parsing import (
    DATE_PATTERN,
    STATUS_RANKS,
    name_key,
    exact_date,
    parse_date,
    parse_int,
    parse_money,
    status_rank,
)
from lakeledger.plans.sql_rules import exact_date as exact_date_sql
from lakeledger.plans.sql_rules import parse_date as sql_date
from lakeledger.plans.sql_rules import parse_int as sql_int
from lakeledger.plans.sql_rules import parse_money as sql_money
from lakeledger.plans.sql_rules import status_rank as sql_rank
from lakeledger.plans.sql_rules import upper_full
from lakeledger.sources.landed import (
    BUSINESS_DATE,
    DATA_COLUMNS,
    LINE_KEY,
    distinct_lines,
    expected_header_column,
)

QUARANTINE_TAIL = ["raw_value", "reason"]


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (F.trim(c) == "")


def _first_reason(rules: list[tuple[F.Column, str]]) -> F.Column:
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(rules):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def _quarantine(lines: DataFrame, reasons: dict[str, F.Column], ident: list[str]) -> DataFrame:
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), r.alias("reason"))
        for c, r in reasons.items()
    ]
    return (
        lines.select("source_file", "line_no", *ident, F.explode(F.array(*checks)).alias("q"))
        .filter(F.col("q.reason").isNotNull())
        .select("source_file", "line_no", "q.column_name", *ident, "q.raw_value", "q.reason")
    )


def quarantine_orders(landed_orders: DataFrame) -> DataFrame:
    """Order values that are missing, unparseable, out of range or unknown, by file and line."""
    o = distinct_lines(landed_orders)
    c = F.col
    status_known = F.upper(F.trim(c("order_status"))).isin(list(STATUS_RANKS))
    reasons = {
        "customer_id": _first_reason([(_blank(c("customer_id")), "missing")]),
        "order_date": _first_reason([
            (_blank(c("order_date")), "missing"),
            (parse_date("order_date").isNull(), "unparseable"),
        ]),
        "product": _first_reason([(_blank(c("product")), "missing")]),
        "quantity": _first_reason([
            (_blank(c("quantity")), "missing"),
            (parse_int("quantity").isNull(), "unparseable"),
            (parse_int("quantity") < 1, "out_of_range"),
        ]),
        "price": _first_reason([
            (_blank(c("price")), "missing"),
            (parse_money("price").isNull(), "unparseable"),
            (parse_money("price") <= 0, "out_of_range"),
        ]),
        "order_status": _first_reason([
            (_blank(c("order_status")), "missing"),
            (~status_known, "unknown_value"),
        ]),
    }
    return _quarantine(o, reasons, ["order_id", "load_date"])


def quarantine_sales(landed_sales: DataFrame) -> DataFrame:
    """Sale values that are missing, unparseable or negative, by file and line."""
    s = distinct_lines(landed_sales)
    c = F.col
    reasons = {
        "order_id": _first_reason([(_blank(c("order_id")), "missing")]),
        "sale_date": _first_reason([
            (_blank(c("sale_date")), "missing"),
            (parse_date("sale_date").isNull(), "unparseable"),
        ]),
    }
    for amount in ("total_amount", "discount", "tax", "final_amount"):
        missing = _blank(c(amount))
        if amount == "discount":
            missing = c(amount).isNotNull() & (F.trim(c(amount)) == "")
            unparseable = c(amount).isNotNull() & parse_money(amount).isNull()
        else:
            unparseable = parse_money(amount).isNull()
        reasons[amount] = _first_reason([
            (missing, "missing"),
            (unparseable, "unparseable"),
            (parse_money(amount) < 0, "out_of_range"),
        ])
    return _quarantine(s, reasons, ["sale_id", "load_date"])


def quarantine_customers(landed_customers: DataFrame) -> DataFrame:
    """Customer values that are missing, malformed or space-padded, by file and line."""
    cu = distinct_lines(landed_customers)
    c = F.col
    email_ok = c("email").rlike(r"^[^@]+@[^@]+$")
    reasons = {
        "customer_id": _first_reason([
            (_blank(c("customer_id")), "missing"),
            (~F.trim(c("customer_id")).rlike(r"^[0-9]+$"), "unparseable"),
            (c("customer_id") != F.trim(c("customer_id")), "padded"),
        ]),
        "name": _first_reason([
            (_blank(c("name")), "missing"),
            (c("name") != F.trim(c("name")), "padded"),
        ]),
        "email": _first_reason([
            (_blank(c("email")), "missing"),
            (~email_ok, "unparseable"),
        ]),
        "signup_date": _first_reason([
            (_blank(c("signup_date")), "missing"),
            (~c("signup_date").rlike(DATE_PATTERN) | F.try_to_date(c("signup_date"), "yyyy-MM-dd").isNull(),
             "unparseable"),
        ]),
    }
    return _quarantine(cu, reasons, ["load_date"])


def null_profile(landed: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, blanks, exact distinct values and longest value per data column.

    Each table is scanned once: the per-column statistics are unpivoted into
    (column, value) pairs and aggregated together. Distinct counts are exact.
    """
    parts = []
    for table, df in landed.items():
        cols = [c for c in DATA_COLUMNS[table] if c in df.columns]
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols]))
            .alias("p")
        ).select("p.column_name", "p.v")
        stats = pairs.groupBy("column_name").agg(
            F.count("*").alias("row_count"),
            F.count(F.when(F.col("v").isNull(), 1)).alias("null_count"),
            F.count(F.when(F.col("v").rlike(r"^\s*$"), 1)).alias("blank_count"),
            F.count_distinct("v").alias("distinct_count"),
            F.max(F.char_length("v")).cast("int").alias("max_length"),
        )
        parts.append(stats.select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeat_profile(landed: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct lines, distinct contents and the repeats between them."""
    parts = []
    for table, df in landed.items():
        cols = [c for c in DATA_COLUMNS[table] if c in df.columns]
        rows = df.select(F.count("*").alias("landed_rows"))
        lines = df.select(*LINE_KEY).distinct().select(F.count("*").alias("distinct_lines"))
        contents = df.select(*cols).distinct().select(F.count("*").alias("distinct_contents"))
        one = df.sparkSession.range(1).select(
            F.lit(table).alias("table_name"),
            rows.scalar().alias("landed_rows"),
            lines.scalar().alias("distinct_lines"),
            contents.scalar().alias("distinct_contents"),
        )
        parts.append(one)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "*",
        (F.col("landed_rows") - F.col("distinct_lines")).alias("repeated_landings"),
        (F.col("distinct_lines") - F.col("distinct_contents")).alias("repeated_contents"),
    )


def late_arrival_profile(landed: dict[str, DataFrame]) -> DataFrame:
    """Histogram of days between each line's business date and its load date."""
    parts = []
    for table, df in landed.items():
        d = exact_date(F.col(BUSINESS_DATE[table]))
        lines = distinct_lines(df.select(BUSINESS_DATE[table], "load_date", *LINE_KEY)).select(
            F.datediff(F.to_date("load_date"), d).cast("int").alias("lateness_days")
        ).filter(F.col("lateness_days").isNotNull())
        parts.append(lines.groupBy("lateness_days").agg(F.count("*").alias("rows"))
                     .select(F.lit(table).alias("table_name"), "lateness_days", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landing_file_freshness(manifest: DataFrame, late_hours: int = 24) -> DataFrame:
    """Hours from the start of a load date to a table's last arrival for it, and whether a run on that date misses it."""
    drops = manifest.groupBy("table_name", "load_date").agg(
        F.count_distinct("source_file").alias("files"), F.max("landed_at").alias("last_landed_at"))
    micros = F.unix_micros("last_landed_at") - F.unix_micros(F.to_timestamp("load_date", "yyyy-MM-dd"))
    hours = micros / 3_600_000_000
    return drops.withColumn("hours", hours).withColumn("late", F.col("hours") >= late_hours)


def orphan_sales(landed_sales: DataFrame, landed_orders: DataFrame) -> DataFrame:
    """Sales whose order id is NULL or names no landed order."""
    pairs = landed_sales.groupBy("sale_id", "order_id").agg(F.min("load_date").alias("first_load_date"))
    known = landed_orders.select("order_id").distinct()
    return pairs.join(known, "order_id", "left_anti").select("sale_id", "order_id", "first_load_date")


def orphan_orders(landed_orders: DataFrame, landed_customers: DataFrame) -> DataFrame:
    """Orders whose (non-NULL) customer number no landed customer row has."""
    known = landed_customers.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    # The numbers are compared first, one row each, so the hot number of a known customer never meets in one task.
    named = landed_orders.filter(F.col("customer_id").isNotNull())
    unknown = named.select("customer_id").distinct().join(known, "customer_id", "left_anti").checkpoint()
    rows = named.join(unknown, "customer_id")
    return (
        rows.select("order_id", "customer_id", *LINE_KEY)
        .distinct()
        .groupBy("order_id", "customer_id")
        .agg(F.count("*").alias("versions"))
    )


def orders_without_sale(landed_orders: DataFrame, landed_sales: DataFrame) -> DataFrame:
    """Landed orders that no landed sale refers to, with their most advanced status."""
    sold = landed_sales.filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    rows = (
        landed_orders.join(sold, "order_id", "left_anti")
        .select("order_id", F.upper(F.trim("order_status")).alias("status"),
                status_rank("order_status").alias("_rank"), "load_date", *LINE_KEY)
    )
    rows = distinct_lines(rows, by=["order_id"])
    return rows.groupBy("order_id").agg(
        F.max_by("status", F.struct("_rank", "load_date", "source_file", "line_no")).alias("status"),
        F.count("*").alias("versions"),
    )


def shared_customer_ids(landed_customers: DataFrame, landed_orders: DataFrame) -> DataFrame:
    """Customer numbers held by two or more distinct person names."""
    c = landed_customers.select(
        F.trim("customer_id").alias("customer_id"), name_key("name").alias("nk"), *LINE_KEY
    ).filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    per = c.groupBy("customer_id").agg(
        F.count_distinct("nk").alias("names"),
        F.count_distinct(*LINE_KEY).alias("lines"),
    ).filter(F.col("names") >= 2)
    orders = (
        landed_orders.select(F.trim("customer_id").alias("customer_id"), "order_id")
        .join(per.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    )
    return per.join(orders, "customer_id", "left").select(
        "customer_id", "names", "lines", F.coalesce("orders", F.lit(0)).alias("orders")
    )


def sale_amount_check(landed_sales: DataFrame) -> DataFrame:
    """Sale lines that break an amount identity: final, tax or discount bounds."""
    raw = ["sale_id", "total_amount", "discount", "tax", "final_amount"]
    s = distinct_lines(landed_sales.select(*raw, *LINE_KEY)).select(
        "source_file", "line_no", "sale_id",
        parse_money("total_amount").alias("t"),
        F.coalesce(parse_money("discount"), F.lit(0).cast("decimal(18,2)")).alias("d"),
        F.when(F.col("discount").isNotNull(), parse_money("discount").isNull()).alias("_d_bad"),
        parse_money("tax").alias("x"),
        parse_money("final_amount").alias("f"),
    ).filter(~F.coalesce(F.col("_d_bad"), F.lit(False)))
    t, d, x, f = (F.col(n) for n in ("t", "d", "x", "f"))
    final_diff = f - (t - d + x)
    tax_diff = x - (t - d) * F.lit(0.1).cast("decimal(2,1)")
    bound = t * F.lit(0.2).cast("decimal(2,1)") + F.lit(0.01).cast("decimal(3,2)")
    checks = F.array(
        F.struct(F.lit("final").alias("check"), final_diff.cast("decimal(18,2)").alias("difference"),
                 (final_diff != 0).alias("bad")),
        F.struct(F.lit("tax").alias("check"), tax_diff.cast("decimal(18,2)").alias("difference"),
                 (F.abs(tax_diff) > F.lit(0.01)).alias("bad")),
        F.struct(F.lit("discount").alias("check"), (d - bound).cast("decimal(18,2)").alias("difference"),
                 ((d < 0) | (d > bound)).alias("bad")),
    )
    return (
        s.select("source_file", "line_no", "sale_id", F.explode(checks).alias("c"))
        .filter(F.coalesce(F.col("c.bad"), F.lit(False)))
        .select("source_file", "line_no", "c.check", "sale_id", "c.difference")
    )


def drop_completeness(manifest: DataFrame) -> DataFrame:
    """Per load date: which tables landed, how many files and the last arrival."""
    has = {t: F.max(F.col("table_name") == t).alias(f"has_{t}") for t in ("customers", "orders", "sales")}
    return (
        manifest.groupBy("load_date")
        .agg(*has.values(), F.count("*").alias("files"), F.max("landed_at").alias("last_landed_at"))
        .withColumn("complete", F.col("has_customers") & F.col("has_orders") & F.col("has_sales"))
    )


def landing_file_audit(manifest: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Per landing of a file: header check, landed versus declared lines, landing number."""
    counts = None
    for table, df in landed.items():
        c = df.groupBy("source_file").agg(F.count_distinct("line_no").alias("landed_rows")).select(
            F.lit(table).alias("table_name"), "source_file", "landed_rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    nth = Window.partitionBy("source_file").orderBy("landed_at", "file_id")
    m = manifest.withColumn("landing_number", F.row_number().over(nth).cast("int"))
    out = m.join(counts, ["table_name", "source_file"], "left")
    landed_rows = F.coalesce("landed_rows", F.lit(0))
    return out.select(
        "file_id", "table_name", "load_date", "source_file",
        F.coalesce(F.col("header") == expected_header_column(F.col("table_name"), F.col("load_date")),
                   F.lit(False)).alias("header_ok"),
        "declared_rows",
        landed_rows.alias("landed_rows"),
        (F.col("declared_rows") - landed_rows).alias("row_gap"),
        "landing_number",
    )


def header_variants(manifest: DataFrame) -> DataFrame:
    """Each distinct header per table, with counts, date range and expectation flags."""
    expected = expected_header_column(F.col("table_name"), F.col("load_date"))
    names = F.array_sort(F.array_distinct(F.split("header", ",")))
    orders_base = DATA_COLUMNS["orders"][:-1]
    def name_set(cols: list[str]) -> F.Column:
        return F.array_sort(F.array(*map(F.lit, cols)))

    same_set = (
        F.when(F.col("table_name") == "customers", names == name_set(DATA_COLUMNS["customers"]))
        .when(F.col("table_name") == "sales", names == name_set(DATA_COLUMNS["sales"]))
        .when(F.col("table_name") == "orders",
              (names == name_set(orders_base)) | (names == name_set(DATA_COLUMNS["orders"])))
        .otherwise(F.lit(False))
    )
    return manifest.groupBy("table_name", "header").agg(
        F.count("*").alias("files"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
        F.min(F.coalesce(F.col("header") == expected, F.lit(False))).alias("expected"),
        F.max(same_set).alias("same_columns"),
    )


def order_status_transitions(landed_orders: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive landed versions of each order."""
    lines = (
        distinct_lines(
            landed_orders.select("order_id", F.upper(F.trim("order_status")).alias("s"), "load_date", *LINE_KEY),
            by=["order_id"],
        )
    )
    w = Window.partitionBy("order_id").orderBy("load_date", "source_file", "line_no")
    pairs = lines.select(F.lag("s").over(w).alias("from_status"), F.col("s").alias("to_status"),
                         F.row_number().over(w).alias("_i"))
    moves = pairs.filter((F.col("_i") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("from_status", "to_status").agg(F.count("*").alias("transitions")).withColumn(
        "regression", status_rank("to_status") < status_rank("from_status")
    )


def late_data_restatement(landed_orders: DataFrame) -> DataFrame:
    """Per order date: orders known by the next day's drop versus in the end."""
    rows = landed_orders.select("order_id", parse_date("order_date").alias("order_date"), "load_date").filter(
        F.col("order_date").isNotNull()
    )
    per = rows.groupBy("order_date", "order_id").agg(
        F.min("load_date").alias("first_load"), F.max("load_date").alias("last_load")
    )
    next_day = F.date_format(F.date_add("order_date", 1), "yyyy-MM-dd")
    return per.groupBy("order_date").agg(
        F.count("*").alias("orders_final"),
        F.count(F.when(F.col("first_load") <= next_day, 1)).alias("orders_next_day"),
        F.max("last_load").alias("last_load_date"),
    ).select(
        "order_date", "orders_final", "orders_next_day",
        (F.col("orders_final") - F.col("orders_next_day")).alias("late_orders"), "last_load_date",
    )


# Reference SQL (DuckDB over the landed tables) for the quality reports.
def _lines_sql(table: str) -> str:
    return f"(SELECT DISTINCT ON (source_file, line_no) * FROM {table})"


def _blank_sql(x: str) -> str:
    return f"({x} IS NULL OR trim({x}, ' ') = '')"


QUARANTINE_ORDERS_SQL = f"""
WITH o AS {_lines_sql('landed_orders')},
q AS (
  SELECT source_file, line_no, order_id, load_date, 'customer_id' AS column_name, customer_id AS raw_value,
         CASE WHEN {_blank_sql('customer_id')} THEN 'missing' END AS reason FROM o
  UNION ALL
  SELECT source_file, line_no, order_id, load_date, 'order_date', order_date,
         CASE WHEN {_blank_sql('order_date')} THEN 'missing'
              WHEN {sql_date('order_date')} IS NULL THEN 'unparseable' END FROM o
  UNION ALL
  SELECT source_file, line_no, order_id, load_date, 'product', product,
         CASE WHEN {_blank_sql('product')} THEN 'missing' END FROM o
  UNION ALL
  SELECT source_file, line_no, order_id, load_date, 'quantity', quantity,
         CASE WHEN {_blank_sql('quantity')} THEN 'missing'
              WHEN {sql_int('quantity')} IS NULL THEN 'unparseable'
              WHEN {sql_int('quantity')} < 1 THEN 'out_of_range' END FROM o
  UNION ALL
  SELECT source_file, line_no, order_id, load_date, 'price', price,
         CASE WHEN {_blank_sql('price')} THEN 'missing'
              WHEN {sql_money('price')} IS NULL THEN 'unparseable'
              WHEN {sql_money('price')} <= 0 THEN 'out_of_range' END FROM o
  UNION ALL
  SELECT source_file, line_no, order_id, load_date, 'order_status', order_status,
         CASE WHEN {_blank_sql('order_status')} THEN 'missing'
              WHEN upper(trim(order_status, ' ')) NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
              THEN 'unknown_value' END FROM o)
SELECT source_file, line_no, column_name, order_id, load_date, raw_value, reason FROM q
WHERE reason IS NOT NULL
"""

_SALE_AMOUNTS = ("total_amount", "discount", "tax", "final_amount")


def _sale_amount_branch(c: str) -> str:
    missing = f"({c} IS NOT NULL AND trim({c}, ' ') = '')" if c == "discount" else _blank_sql(c)
    unparse = f"({c} IS NOT NULL AND {sql_money(c)} IS NULL)" if c == "discount" else f"{sql_money(c)} IS NULL"
    return f"""SELECT source_file, line_no, sale_id, load_date, '{c}', {c},
         CASE WHEN {missing} THEN 'missing' WHEN {unparse} THEN 'unparseable'
              WHEN {sql_money(c)} < 0 THEN 'out_of_range' END FROM s"""


QUARANTINE_SALES_SQL = f"""
WITH s AS {_lines_sql('landed_sales')},
q AS (
  SELECT source_file, line_no, sale_id, load_date, 'order_id' AS column_name, order_id AS raw_value,
         CASE WHEN {_blank_sql('order_id')} THEN 'missing' END AS reason FROM s
  UNION ALL
  SELECT source_file, line_no, sale_id, load_date, 'sale_date', sale_date,
         CASE WHEN {_blank_sql('sale_date')} THEN 'missing'
              WHEN {sql_date('sale_date')} IS NULL THEN 'unparseable' END FROM s
  UNION ALL
  {' UNION ALL '.join(_sale_amount_branch(c) for c in _SALE_AMOUNTS)})
SELECT source_file, line_no, column_name, sale_id, load_date, raw_value, reason FROM q
WHERE reason IS NOT NULL
"""

QUARANTINE_CUSTOMERS_SQL = f"""
WITH c AS {_lines_sql('landed_customers')},
q AS (
  SELECT source_file, line_no, load_date, 'customer_id' AS column_name, customer_id AS raw_value,
         CASE WHEN {_blank_sql('customer_id')} THEN 'missing'
              WHEN NOT regexp_full_match(trim(customer_id, ' '), '[0-9]+') THEN 'unparseable'
              WHEN customer_id <> trim(customer_id, ' ') THEN 'padded' END AS reason FROM c
  UNION ALL
  SELECT source_file, line_no, load_date, 'name', name,
         CASE WHEN {_blank_sql('name')} THEN 'missing'
              WHEN name <> trim(name, ' ') THEN 'padded' END FROM c
  UNION ALL
  SELECT source_file, line_no, load_date, 'email', email,
         CASE WHEN {_blank_sql('email')} THEN 'missing'
              WHEN NOT regexp_full_match(email, '[^@]+@[^@]+') THEN 'unparseable' END FROM c
  UNION ALL
  SELECT source_file, line_no, load_date, 'signup_date', signup_date,
         CASE WHEN {_blank_sql('signup_date')} THEN 'missing'
              WHEN NOT regexp_full_match(signup_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   OR try_strptime(signup_date, '%Y-%m-%d') IS NULL THEN 'unparseable' END FROM c)
SELECT source_file, line_no, column_name, load_date, raw_value, reason FROM q WHERE reason IS NOT NULL
"""


def _profile_branch(table: str, col: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {col} IS NULL) AS null_count,
       count(*) FILTER (WHERE regexp_full_match({col}, '\\s*')) AS blank_count,
       count(DISTINCT {col}) AS distinct_count, CAST(max(length({col})) AS INTEGER) AS max_length
FROM landed_{table}"""


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_branch(t, c) for t in ("customers", "orders", "sales") for c in DATA_COLUMNS[t]
)


def _repeat_branch(table: str) -> str:
    cols = ", ".join(DATA_COLUMNS[table])
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM landed_{table}) AS landed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM landed_{table})) AS distinct_lines,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM landed_{table})) AS distinct_contents"""


REPEAT_PROFILE_SQL = f"""
SELECT table_name, landed_rows, distinct_lines, distinct_contents,
       landed_rows - distinct_lines AS repeated_landings, distinct_lines - distinct_contents AS repeated_contents
FROM ({' UNION ALL '.join(_repeat_branch(t) for t in ('customers', 'orders', 'sales'))})
"""


def _late_branch(table: str) -> str:
    d = BUSINESS_DATE[table]
    return f"""SELECT '{table}' AS table_name,
       CAST(date_diff('day', {exact_date_sql(d)}, CAST(load_date AS DATE)) AS INTEGER) AS lateness_days
FROM {_lines_sql('landed_' + table)} WHERE {exact_date_sql(d)} IS NOT NULL"""


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT table_name, lateness_days, count(*) AS rows
FROM ({' UNION ALL '.join(_late_branch(t) for t in ('customers', 'orders', 'sales'))})
GROUP BY 1, 2
"""

ORPHAN_SALES_SQL = """
SELECT sale_id, order_id, min(load_date) AS first_load_date FROM landed_sales s
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM landed_orders o WHERE o.order_id = s.order_id)
GROUP BY sale_id, order_id
"""

ORPHAN_ORDERS_SQL = """
SELECT order_id, customer_id, count(DISTINCT (source_file, line_no)) AS versions FROM landed_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM landed_customers c WHERE c.customer_id = o.customer_id)
GROUP BY order_id, customer_id
"""

ORDERS_WITHOUT_SALE_SQL = f"""
WITH o AS (SELECT * FROM {_lines_sql('landed_orders')} x
           WHERE NOT EXISTS (SELECT 1 FROM landed_sales s WHERE s.order_id = x.order_id))
SELECT order_id, arg_max(upper(trim(order_status, ' ')),
                         ({sql_rank('order_status')}, load_date, source_file, line_no)) AS status,
       count(*) AS versions
FROM o GROUP BY order_id
"""

SHARED_CUSTOMER_IDS_SQL = f"""
WITH c AS (SELECT trim(customer_id, ' ') AS customer_id, {upper_full("trim(name, ' ')")} AS nk,
                  source_file, line_no
           FROM landed_customers WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''),
per AS (SELECT customer_id, count(DISTINCT nk) AS names, count(DISTINCT (source_file, line_no)) AS lines
        FROM c GROUP BY customer_id HAVING count(DISTINCT nk) >= 2)
SELECT p.customer_id, p.names, p.lines,
       (SELECT count(DISTINCT order_id) FROM landed_orders o
        WHERE trim(o.customer_id, ' ') = p.customer_id) AS orders
FROM per p
"""

SALE_AMOUNT_CHECK_SQL = f"""
WITH s AS (
  SELECT source_file, line_no, sale_id, {sql_money('total_amount')} AS t,
         coalesce({sql_money('discount')}, 0) AS d, {sql_money('tax')} AS x, {sql_money('final_amount')} AS f
  FROM {_lines_sql('landed_sales')}
  WHERE discount IS NULL OR {sql_money('discount')} IS NOT NULL),
c AS (
  SELECT source_file, line_no, 'final' AS "check", sale_id, CAST(f - (t - d + x) AS DECIMAL(18,2)) AS difference,
         f <> t - d + x AS bad FROM s
  UNION ALL
  SELECT source_file, line_no, 'tax', sale_id, CAST(x - (t - d) * 0.1 AS DECIMAL(18,2)),
         abs(x - (t - d) * 0.1) > 0.01 FROM s
  UNION ALL
  SELECT source_file, line_no, 'discount', sale_id, CAST(d - (t * 0.2 + 0.01) AS DECIMAL(18,2)),
         d < 0 OR d > t * 0.2 + 0.01 FROM s)
SELECT source_file, line_no, "check", sale_id, difference FROM c WHERE bad
"""

LANDING_FILE_FRESHNESS_SQL = """
SELECT table_name, load_date, count(DISTINCT source_file) AS files, max(landed_at) AS last_landed_at,
       (epoch_us(max(landed_at)) - epoch_us(CAST(load_date AS TIMESTAMP))) / 3600000000 AS hours, hours >= 24 AS late
FROM drop_files GROUP BY table_name, load_date
"""

DROP_COMPLETENESS_SQL = """
SELECT load_date, bool_or(table_name = 'customers') AS has_customers, bool_or(table_name = 'orders') AS has_orders,
       bool_or(table_name = 'sales') AS has_sales, count(*) AS files, max(landed_at) AS last_landed_at,
       bool_or(table_name = 'customers') AND bool_or(table_name = 'orders') AND bool_or(table_name = 'sales')
         AS complete
FROM drop_files GROUP BY load_date
"""

def _expected_header_sql(p: str = "") -> str:
    return (
        f"CASE {p}table_name WHEN 'customers' THEN 'customer_id,name,email,country,signup_date' "
        "WHEN 'sales' THEN 'sale_id,order_id,sale_date,total_amount,discount,tax,final_amount' "
        "WHEN 'orders' THEN 'order_id,customer_id,order_date,product,quantity,price,order_status' "
        f"|| CASE WHEN {p}load_date >= '2026-07-01' THEN ',coupon_code' ELSE '' END END"
    )

LANDING_FILE_AUDIT_SQL = f"""
WITH counts AS (
  SELECT 'customers' AS table_name, source_file, count(DISTINCT line_no) AS n FROM landed_customers GROUP BY 2
  UNION ALL SELECT 'orders', source_file, count(DISTINCT line_no) FROM landed_orders GROUP BY 2
  UNION ALL SELECT 'sales', source_file, count(DISTINCT line_no) FROM landed_sales GROUP BY 2)
SELECT m.file_id, m.table_name, m.load_date, m.source_file,
       coalesce(m.header = ({_expected_header_sql('m.')}), false) AS header_ok, m.declared_rows,
       coalesce(c.n, 0) AS landed_rows, m.declared_rows - coalesce(c.n, 0) AS row_gap,
       CAST(row_number() OVER (PARTITION BY m.source_file ORDER BY m.landed_at, m.file_id) AS INTEGER)
         AS landing_number
FROM drop_files m LEFT JOIN counts c ON c.table_name = m.table_name AND c.source_file = m.source_file
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH l AS (SELECT order_id, upper(trim(order_status, ' ')) AS s, load_date, source_file, line_no
           FROM {_lines_sql('landed_orders')}),
p AS (SELECT lag(s) OVER w AS from_status, s AS to_status, row_number() OVER w AS i FROM l
      WINDOW w AS (PARTITION BY order_id ORDER BY load_date, source_file, line_no))
SELECT from_status, to_status, count(*) AS transitions,
       {sql_rank('to_status')} < {sql_rank('from_status')} AS regression
FROM p WHERE i > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
"""

LATE_DATA_RESTATEMENT_SQL = f"""
WITH r AS (SELECT order_id, {sql_date('order_date')} AS order_date, load_date FROM landed_orders),
per AS (SELECT order_date, order_id, min(load_date) AS first_load, max(load_date) AS last_load
        FROM r WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_date, count(*) AS orders_final,
       count(*) FILTER (WHERE first_load <= strftime(order_date + 1, '%Y-%m-%d')) AS orders_next_day,
       count(*) - count(*) FILTER (WHERE first_load <= strftime(order_date + 1, '%Y-%m-%d')) AS late_orders,
       max(last_load) AS last_load_date
FROM per GROUP BY order_date
"""

HEADER_VARIANTS_SQL = f"""
WITH h AS (SELECT *, coalesce(header = ({_expected_header_sql()}), false) AS ok,
                  list_sort(list_distinct(string_split(header, ','))) AS names FROM drop_files)
SELECT table_name, header, count(*) AS files, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
       bool_and(ok) AS expected,
       bool_or(CASE table_name
         WHEN 'customers' THEN names = list_sort(['customer_id','name','email','country','signup_date'])
         WHEN 'sales' THEN names = list_sort(['sale_id','order_id','sale_date','total_amount','discount','tax',
                                              'final_amount'])
         WHEN 'orders' THEN names = list_sort(['order_id','customer_id','order_date','product','quantity','price',
                                               'order_status'])
                         OR names = list_sort(['order_id','customer_id','order_date','product','quantity','price',
                                               'order_status','coupon_code'])
         ELSE false END) AS same_columns
FROM h GROUP BY table_name, header
"""
