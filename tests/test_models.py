"""Models against exact answers on data the tests build."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np

from lakeledger.plans import models


def made_up_orders(spark, n=4000, seed=11):
    """Current-order rows whose cancellation follows a known logistic law."""
    rnd = random.Random(seed)
    products = ["Phone", "Laptop", "Monitor", "Tablet", "Headphones"]
    rows = []
    for i in range(n):
        price = Decimal(rnd.randint(10000, 200000)) / 100
        q = rnd.randint(1, 5)
        prod = rnd.choice(products)
        z = -3 + 1.2 * float(price) / 1000 + 0.3 * q + (0.8 if prod == "Tablet" else 0)
        status = "CANCELLED" if rnd.random() < 1 / (1 + math.exp(-z)) else rnd.choice(["PLACED", "SHIPPED", "DELIVERED"])
        rows.append((f"o{i}", "1", dt.date(2026, 1, 1), prod, q, price, status, None, 1, "2026-01-01", "2026-01-01"))
    rows.append(("bad", "1", dt.date(2026, 1, 1), "Gadget", 1, Decimal("5.00"), "PLACED", None, 1, "x", "x"))
    return spark.createDataFrame(
        rows,
        "order_id string, customer_id string, order_date date, product string, quantity int, price decimal(18,2), "
        "order_status string, coupon_code string, versions bigint, first_load_date string, last_load_date string",
    )


def test_logistic_fit_is_the_maximum_likelihood_solution(spark):
    orders = made_up_orders(spark)
    fitted = {r.feature: (r.coefficient, r.rows) for r in models.fit_cancellation_model(orders).collect()}
    train = models.cancellation_training_rows(orders).toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in models.FEATURES])
    y = train["label"].to_numpy(float)
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    names = ["intercept", *models.FEATURES]
    for name, want in zip(names, b):
        assert abs(fitted[name][0] - want) < 1e-5
        assert fitted[name][1] == len(train) == 4000
    scores = models.score_cancellations(orders, models.fit_cancellation_model(orders)).toPandas()
    assert len(scores) == 4000 and scores["probability"].between(0, 1).all()


def test_forecast_recovers_trend_and_weekday(spark):
    start = dt.date(2026, 1, 1)
    rows = [(start + dt.timedelta(days=i), Decimal(100 + 2 * i + (50 if (start + dt.timedelta(days=i)).weekday() == 5 else 0)))
            for i in range(120)]
    daily = spark.createDataFrame(rows, "day date, net_revenue decimal(28,2)")
    out = {r.day: r.forecast for r in models.forecast_daily_revenue(daily, 14).collect()}
    assert len(out) == 14
    for day, f in out.items():
        i = (day - start).days
        want = 100 + 2 * i + (50 if day.weekday() == 5 else 0)
        assert abs(f - want) < 1e-6
