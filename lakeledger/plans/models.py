"""Models over the current tables, fitted with Spark MLlib.

* A logistic model of order cancellation on price, quantity and product.
* K-means customer segments on recency, frequency and spend.
* A daily net-revenue forecast from trend and weekday effects.

Fitting runs distributed in MLlib; only fitted coefficients (a handful of
numbers) come back to the driver, and scoring uses them as Column
expressions, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from lakeledger.functions.parsing import PRODUCTS, STATUS_RANKS
from lakeledger.plans.analytics import customer_spend

# Model features in output order; Headphones is the base product.
FEATURES = ["price_k", "quantity", "is_phone", "is_laptop", "is_monitor", "is_tablet"]
BASE_PRODUCT = "Headphones"


def cancellation_training_rows(orders: DataFrame) -> DataFrame:
    """Current orders usable for the model, with their label and features."""
    rows = orders.filter(
        F.col("price").isNotNull() & F.col("quantity").isNotNull()
        & F.col("product").isin(list(PRODUCTS)) & F.col("order_status").isin(list(STATUS_RANKS))
    )
    return rows.select(
        "order_id",
        (F.col("order_status") == "CANCELLED").cast("int").alias("label"),
        (F.col("price").cast("double") / 1000).alias("price_k"),
        F.col("quantity").cast("double").alias("quantity"),
        *[(F.col("product") == p).cast("double").alias(f"is_{p.lower()}")
          for p in ("Phone", "Laptop", "Monitor", "Tablet")],
    )


def fit_cancellation_model(orders: DataFrame, max_iter: int = 500, tol: float = 1e-12) -> DataFrame:
    """Unregularised maximum-likelihood logistic regression of cancellation.

    Returns one row per coefficient (``intercept`` first) with the number of
    training rows.
    """
    train = cancellation_training_rows(orders).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
        )
        model = lr.fit(data)
        n = train.count()
    finally:
        train.unpersist()
    coefs = [("intercept", float(model.intercept))]
    coefs += [(name, float(v)) for name, v in zip(FEATURES, model.coefficients.toArray())]
    spark = orders.sparkSession
    return spark.createDataFrame(
        [(f, c, n) for f, c in coefs], "feature string, coefficient double, rows bigint"
    )


def score_cancellations(orders: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Probability of cancellation for every training-eligible current order."""
    # One row per feature: a bounded list.
    b = {r.feature: r.coefficient for r in coefficients.collect()}
    x_b = F.lit(b["intercept"])
    for f in FEATURES:
        x_b = x_b + F.col(f) * F.lit(b[f])
    rows = cancellation_training_rows(orders)
    return rows.select("order_id", "label", (F.lit(1.0) / (F.lit(1.0) + F.exp(-x_b))).alias("probability"))


def customer_segments(curated: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means segments of customers on log recency, frequency and spend (standardised).

    ``segment`` numbers clusters 1..k by mean spend, highest first, so labels
    are stable across refits.
    """
    spend = customer_spend(curated, materialize=True)
    as_of = spend.select(F.date_add(F.max("last_sale_date"), 1)).scalar()
    base = spend.select(
        "customer_id",
        F.datediff(as_of, "last_sale_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    feats = base.select(
        "*",
        F.log1p("recency_days").alias("f_r"),
        F.log1p("frequency").alias("f_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_m"),
    )
    vec = VectorAssembler(inputCols=["f_r", "f_f", "f_m"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(scaled)
    out = model.transform(scaled)
    # One row per cluster: a bounded table used to relabel clusters by spend.
    order = out.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("_spend"))
    ranks = [r.cluster for r in order.orderBy(F.col("_spend").desc(), "cluster").collect()]
    relabel = F.lit(None).cast("int")
    for i, c in enumerate(ranks):
        relabel = F.when(F.col("cluster") == c, F.lit(i + 1)).otherwise(relabel)
    return out.select("customer_id", "recency_days", "frequency", "monetary", relabel.alias("segment"))


def forecast_daily_revenue(daily: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily net revenue forecast for ``horizon_days`` after the last day of ``daily``.

    ``daily`` has one row per calendar day (``day``, ``net_revenue``). The
    model is ordinary least squares on a linear trend plus weekday effects;
    the band is the fitted value plus or minus 1.96 residual standard errors.
    """
    daily = daily.checkpoint()  # one row per day, read several times
    lo = daily.select(F.min("day")).scalar()
    feat = lambda d: [
        F.datediff(d, lo).cast("double").alias("t"),
        *[(F.dayofweek(d) == i).cast("double").alias(f"dow{i}") for i in range(2, 8)],
    ]
    cols = ["t", *[f"dow{i}" for i in range(2, 8)]]
    train = daily.select(*feat(F.col("day")), F.col("net_revenue").cast("double").alias("y"))
    train = VectorAssembler(inputCols=cols, outputCol="features").transform(train)
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="normal").fit(train)
    sigma = math.sqrt(model.summary.meanSquaredError)
    future = daily.agg(F.max("day").alias("hi")).select(
        F.explode(F.sequence(F.date_add("hi", 1), F.date_add("hi", horizon_days))).alias("day")
    )
    pred = F.lit(float(model.intercept))
    for name, coef in zip(cols, model.coefficients.toArray()):
        pred = pred + F.col(name) * F.lit(float(coef))
    fx = future.select("day", *feat(F.col("day")))
    return fx.select(
        "day",
        pred.alias("forecast"),
        (pred - F.lit(1.96 * sigma)).alias("lower_95"),
        (pred + F.lit(1.96 * sigma)).alias("upper_95"),
    )
