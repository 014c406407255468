"""Approximate and sampled results stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from lakeledger import jobs

from .conftest import duck, folder


def test_distinct_customers_within_bounds(spark):
    src = folder("sf0.01")
    exact = dict(duck(src).execute(f"""
        SELECT {_date('order_date')} AS d, count(DISTINCT trim(customer_id, ' '))
        FROM landed_orders WHERE {_date('order_date')} IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1
    """).fetchall())
    got = {r.order_date: r.approx_customers for r in jobs.approx_daily_distinct_customers(spark, src).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _date(c):
    from lakeledger.plans.sql_rules import parse_date

    return parse_date(c)


def test_price_quantiles_within_rank_error(spark):
    from lakeledger.plans.sql_rules import parse_money

    src = folder("sf0.01")
    prices = defaultdict(list)
    for product, price in duck(src).execute(
        f"SELECT trim(product, ' '), {parse_money('price')} FROM landed_orders WHERE {parse_money('price')} IS NOT NULL"
    ).fetchall():
        prices[product].append(price)
    for r in jobs.approx_price_quantiles(spark, src).collect():
        vals = sorted(prices[r.product])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_customers_bounds(spark):
    src = folder("sf0.01")
    counts = dict(duck(src).execute(
        "SELECT customer_id, count(*) FROM landed_orders WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.customer_id: r.approx_rows for r in jobs.approx_heavy_customers(spark, src).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    for c, est in got.items():
        assert counts[c] >= 0.005 * n and counts[c] <= est <= counts[c] + 0.005 * n


def test_sampled_revenue_close_for_large_products(spark):
    src = folder("sf0.1")
    from lakeledger.plans import analytics

    curated = jobs.curated_sales(spark, src)
    net = analytics.net_sales(curated).filter("sale_date IS NOT NULL")
    exact = {r["product"]: (r["n"], float(r["s"] or 0)) for r in
             net.groupBy("product").agg({"final_amount": "sum", "*": "count"})
             .withColumnRenamed("sum(final_amount)", "s").withColumnRenamed("count(1)", "n").collect()}
    est = {r.product: r.est_revenue for r in analytics.sampled_product_revenue(curated).collect()}
    big = [p for p, (n, _) in exact.items() if n >= 10_000]
    assert big
    for p in big:
        assert abs(est[p] - exact[p][1]) <= 0.10 * exact[p][1]
