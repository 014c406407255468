"""Jobs without a single SQL statement, checked against SQL counts, formulas and invariants."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from lakeledger import jobs
from lakeledger.__main__ import available_jobs, main
from lakeledger.plans import models

from .conftest import folder


def test_scores_follow_the_fitted_coefficients(spark):
    orders = jobs.orders_current(spark, folder("sf0.001"))
    coefs = models.fit_cancellation_model(orders)
    b = {r.feature: r.coefficient for r in coefs.collect()}
    train = {r.order_id: r for r in models.cancellation_training_rows(orders).collect()}
    for r in models.score_cancellations(orders, coefs).collect():
        x = train[r.order_id]
        z = b["intercept"] + sum(b[f] * x[f] for f in models.FEATURES)
        assert abs(r.probability - 1 / (1 + math.exp(-z))) < 1e-12
        assert r.label == x["label"]


def test_segments_cover_every_customer_and_follow_spend(spark):
    src = folder("sf0.01")
    seg = jobs.customer_kmeans_segments(spark, src)
    spend = jobs.customer_rfm_segments(spark, src)
    assert seg.count() == spend.count() == seg.select("customer_id").distinct().count()
    means = [r.m for r in seg.groupBy("segment").agg(F.avg(F.col("monetary").cast("double")).alias("m"))
             .orderBy("segment").collect()]
    assert len(means) == 4 and means == sorted(means, reverse=True)


def test_command_line_writes_a_job_result(spark, scratch):
    assert "customer_ltv" in available_jobs() and "lakehouse_refresh" in available_jobs()
    out = os.path.join(scratch, "ltv")
    main(["customer_ltv", folder("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == jobs.customer_ltv(spark, folder("sf0.001")).count()
