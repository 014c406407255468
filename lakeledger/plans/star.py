"""Star schema for reporting tools: sales facts with customer, product and calendar dimensions.

A dimension row's key is a hash of what identifies the row, so a rerun gives it the same key, and facts
get their product and calendar keys without a join. Rows without a counterpart point to a dimension's 'unknown' row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.plans.sql_rules import with_current
from lakeledger.sources.store import TableStore

LAYER = "star"
UNKNOWN = "unknown"
STAR_COLUMNS = ["sale_id", "sale_date", "product", "customer_id", "email", "country", "valid_from", "final_amount"]


def _key(*columns: str) -> F.Column:
    """Hash of the columns' values; NULL differs from every text."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def _with_unknown(rows: DataFrame, key: str) -> DataFrame:
    spark = rows.sparkSession
    nothing = spark.range(1).select(*(F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in rows.schema))
    return rows.unionByName(nothing)


def customer_dimension(history: DataFrame) -> DataFrame:
    """One row per customer version. Versions alike in all but their end are numbered to tell their keys apart."""
    version = ["customer_id", "name_key", "valid_from", "email", "country", "signup_date"]
    copy = F.row_number().over(Window.partitionBy(*version).orderBy(F.col("valid_to").asc_nulls_last()))
    return history.withColumn("copy", copy).withColumn("customer_key", _key(*version, "copy")).drop("copy")


def product_dimension(orders: DataFrame) -> DataFrame:
    products = orders.select("product").filter(F.col("product").isNotNull()).distinct()
    return products.withColumn("product_key", _key("product"))


def calendar_dimension(sales: DataFrame) -> DataFrame:
    """Every day from the first to the last sale date."""
    ends = sales.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).filter("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.select("day", F.year("day").alias("year"), F.month("day").alias("month"), F.dayofweek("day").alias("weekday"),
                       _key("day").alias("calendar_key"))


def sales_facts(curated: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per curated sale with its keys, the customer as they stood on the sale date.

    ``curated`` should be stored, since it is read twice: only sales whose number belongs to one person look for a version.
    """
    known = F.coalesce((F.col("customer_match") == "unique") & F.col("sale_date").isNotNull(), F.lit(False))
    keys = [F.when(F.col("product").isNull(), UNKNOWN).otherwise(_key("product")).alias("product_key"),
            F.when(F.col("sale_date").isNull(), UNKNOWN).otherwise(F.sha2(F.to_json(F.struct(F.col("sale_date").alias("day"))), 256))
            .alias("calendar_key")]
    # The last version of each day that has any; the first of them also covers the time before it.
    lasting = customers.filter("customer_key <> 'unknown' and (valid_to is null or valid_to > valid_from)")
    earliest = lasting.groupBy("customer_id", "name_key").agg(F.min("valid_from").alias("earliest"))
    since = F.when(F.col("valid_from") > F.col("earliest"), F.col("valid_from")).otherwise(F.lit("0001-01-01").cast("date"))
    versions = lasting.join(earliest, ["customer_id", "name_key"]).select(
        F.col("customer_id").alias("number"), since.alias("since"), F.col("valid_to").alias("until"), "customer_key").checkpoint()
    at = ((F.col("customer_id") == F.col("number")) & (F.col("sale_date") >= F.col("since"))
          & (F.col("until").isNull() | (F.col("sale_date") < F.col("until"))))
    found = curated.filter(known).join(versions, at, "left").select(
        "sale_id", "final_amount", F.coalesce("customer_key", F.lit(UNKNOWN)).alias("customer_key"), *keys)
    return found.unionByName(curated.filter(~known).select("sale_id", "final_amount", F.lit(UNKNOWN).alias("customer_key"), *keys))


def build_star(store: TableStore, curated: DataFrame, orders: DataFrame, history: DataFrame) -> None:
    """Writes the three dimensions and the facts, which become current together.

    Raises and leaves the stored tables as they were if a fact has a key that its dimension lacks.
    """
    curated = curated.select("sale_id", "sale_date", "final_amount", "customer_id", "customer_match", "product").checkpoint()
    staged = {
        "customer": store.stage(_with_unknown(customer_dimension(history), "customer_key"), LAYER, "customer"),
        "product": store.stage(_with_unknown(product_dimension(orders), "product_key"), LAYER, "product"),
        "calendar": store.stage(_with_unknown(calendar_dimension(curated), "calendar_key"), LAYER, "calendar"),
    }
    facts = store.stage(sales_facts(curated, store.read_staged(staged["customer"])), LAYER, "sales")
    for name, dimension in staged.items():
        key = f"{name}_key"
        used = store.read_staged(facts).select(key).distinct()
        lost = used.join(store.read_staged(dimension), key, "left_anti").first()
        if lost:
            raise ValueError(f"sales refer to a missing {name}: {lost[0]}")
    store.commit_staged([*staged.values(), facts])


def read_star(store: TableStore) -> DataFrame:
    """Every stored fact with the details of its dimension rows."""
    customers = store.read(LAYER, "customer").select("customer_key", "customer_id", "email", "country", "valid_from")
    return (store.read(LAYER, "sales").join(customers, "customer_key")
            .join(store.read(LAYER, "product"), "product_key")
            .join(store.read(LAYER, "calendar").select("calendar_key", F.col("day").alias("sale_date")), "calendar_key")
            .select(STAR_COLUMNS))


# Reference SQL: of a customer's versions the last one begun by the sale date counts, else the last of the first day.
SALES_STAR_SCHEMA_SQL = with_current("""
, ordered AS (
  SELECT *, row_number() OVER w AS at,
         row_number() OVER w = 1
         OR NOT (email IS NOT DISTINCT FROM lag(email) OVER w AND country IS NOT DISTINCT FROM lag(country) OVER w
                 AND signup_date IS NOT DISTINCT FROM lag(signup_date) OVER w) AS starts
  FROM ck2 WINDOW w AS (PARTITION BY customer_id, name_key ORDER BY load_date, source_file, line_no)),
versions AS (SELECT *, CAST(load_date AS DATE) AS valid_from FROM ordered WHERE starts),
candidates AS (
  SELECT s.sale_id, s.sale_date, s.product, v.customer_id, v.email, v.country, v.valid_from, s.final_amount,
         row_number() OVER (PARTITION BY s.sale_id ORDER BY v.valid_from <= s.sale_date DESC,
             abs(date_diff('day', v.valid_from, s.sale_date)), v.at DESC) AS choice
  FROM curated_sales s LEFT JOIN versions v
    ON s.customer_match = 'unique' AND s.sale_date IS NOT NULL AND s.customer_id = v.customer_id)
SELECT * EXCLUDE (choice) FROM candidates WHERE choice = 1
""")
