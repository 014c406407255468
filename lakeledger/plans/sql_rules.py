"""The typing and normalisation rules written as DuckDB SQL.

The reference SQL statements beside each plan are independent statements of
what a job returns, run by the tests in DuckDB over the same landed tables.
They share these fragments so that each rule is written once. DuckDB has no
full Unicode upper-case mapping for ß, so ``upper_full`` adds it by hand.
"""

from __future__ import annotations


def parse_int(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END)")


def parse_money(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST(round(TRY_CAST(trim({x}, ' ') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END)")


def parse_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim({x}, ' '), '%Y-%m-%d') AS DATE) END)")


def exact_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def upper_full(x: str) -> str:
    return f"replace(upper({x}), 'ẞ', 'SS')"


def status_rank(x: str) -> str:
    s = f"upper(trim({x}, ' '))"
    return (f"(CASE WHEN {s} IN ('DELIVERED', 'CANCELLED') THEN 3 WHEN {s} = 'SHIPPED' THEN 2 "
            f"WHEN {s} = 'PLACED' THEN 1 ELSE 0 END)")


def normalize_product(x: str) -> str:
    t = f"trim({x}, ' ')"
    names = ("Phone", "Headphones", "Laptop", "Monitor", "Tablet")
    whens = " ".join(f"WHEN lower({t}) = '{n.lower()}' THEN '{n}'" for n in names)
    return f"(CASE {whens} ELSE {t} END)"


def _lines(table: str) -> str:
    return f"(SELECT DISTINCT ON (source_file, line_no) * FROM {table})"


SILVER_CTES = f"""
bc AS {_lines('landed_customers')},
bo AS {_lines('landed_orders')},
bs AS {_lines('landed_sales')},
silver_customers AS (
  SELECT customer_id, {upper_full('name')} AS name, email, country,
         {exact_date('signup_date')} AS signup_date, load_date, source_file
  FROM bc WHERE customer_id IS NOT NULL),
silver_orders AS (
  SELECT o.customer_id, o.order_id, {parse_date('o.order_date')} AS order_date, o.product,
         {parse_int('o.quantity')} AS quantity, {parse_money('o.price')} AS price, o.order_status,
         o.coupon_code, c.name AS customer_name, c.email AS customer_email, c.country, c.signup_date
  FROM bo o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id),
silver_sales AS (
  SELECT s.order_id, s.sale_id, {parse_date('s.sale_date')} AS sale_date,
         {parse_money('s.total_amount')} AS total_amount, {parse_money('s.discount')} AS discount,
         {parse_money('s.tax')} AS tax, {parse_money('s.final_amount')} AS final_amount,
         o.customer_id, o.order_date, o.product, o.quantity, o.price, o.order_status, o.coupon_code,
         o.customer_name, o.customer_email, o.country, o.signup_date
  FROM bs s LEFT JOIN silver_orders o ON s.order_id = o.order_id)
"""

CURRENT_CTES = f"""
ol AS {_lines('landed_orders')},
oc AS (
  SELECT order_id, nullif(trim(customer_id, ' '), '') AS customer_id,
         {parse_date('order_date')} AS order_date, {normalize_product('product')} AS product,
         {parse_int('quantity')} AS quantity, {parse_money('price')} AS price,
         upper(trim(order_status, ' ')) AS order_status, coupon_code,
         count(*) OVER w AS versions, min(load_date) OVER w AS first_load_date,
         max(load_date) OVER w AS last_load_date,
         row_number() OVER (PARTITION BY order_id ORDER BY {status_rank('order_status')} DESC,
                            load_date DESC, source_file DESC, line_no DESC) AS rn
  FROM ol WINDOW w AS (PARTITION BY order_id)),
orders_current AS (SELECT * EXCLUDE (rn) FROM oc WHERE rn = 1),
cl AS {_lines('landed_customers')},
ck AS (
  SELECT nullif(trim(customer_id, ' '), '') AS customer_id, {upper_full("trim(name, ' ')")} AS name_key,
         trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, trim(country, ' ') AS country,
         {exact_date('signup_date')} AS signup_date, load_date, source_file, line_no
  FROM cl),
ck2 AS (SELECT * FROM ck WHERE customer_id IS NOT NULL AND name_key IS NOT NULL AND name_key <> ''),
cc AS (
  SELECT *, count(*) OVER w AS versions, min(load_date) OVER w AS first_load_date,
         max(load_date) OVER w AS last_load_date,
         row_number() OVER (PARTITION BY customer_id, name_key
                            ORDER BY load_date DESC, source_file DESC, line_no DESC) AS rn
  FROM ck2 WINDOW w AS (PARTITION BY customer_id, name_key)),
customers_current AS (
  SELECT customer_id, name_key, name, email, country, signup_date, versions, first_load_date,
         last_load_date FROM cc WHERE rn = 1),
sr AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY load_date, source_file, line_no) AS rn
  FROM landed_sales),
sales_current AS (
  SELECT sale_id, order_id, {parse_date('sale_date')} AS sale_date,
         {parse_money('total_amount')} AS total_amount, {parse_money('discount')} AS discount,
         {parse_money('tax')} AS tax, {parse_money('final_amount')} AS final_amount, load_date
  FROM sr WHERE rn = 1),
holders AS (
  SELECT customer_id, count(*) AS n, max(country) AS country FROM customers_current GROUP BY customer_id),
curated_sales AS (
  SELECT s.sale_id, s.order_id, s.sale_date, s.final_amount, s.discount, o.customer_id, o.order_date,
         o.product, o.quantity, o.price, o.order_status,
         CASE WHEN h.n = 1 THEN h.country END AS country,
         CASE WHEN h.n IS NULL THEN 'none' WHEN h.n = 1 THEN 'unique' ELSE 'shared' END AS customer_match
  FROM sales_current s LEFT JOIN orders_current o ON s.order_id = o.order_id
  LEFT JOIN holders h ON o.customer_id = h.customer_id),
net_sales AS (SELECT * FROM curated_sales WHERE order_status IS DISTINCT FROM 'CANCELLED')
"""


def with_silver(select: str) -> str:
    return f"WITH {SILVER_CTES.strip()}\n{select.strip()}"


def with_current(select: str) -> str:
    """Prefixes the current-table CTEs; ``select`` may start with more CTEs (", name AS ...")."""
    return f"WITH {CURRENT_CTES.strip()}\n{select.strip()}"
