"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

A job reads ``landed_customers``, ``landed_orders``, ``landed_sales`` and
``drop_files`` from the folder (columnar images of the daily CSV drops and
their manifest), runs one plan over all of it and returns the resulting
DataFrame. Jobs that keep state (history tables, merges, streams) write under
the table store named by ``spark.lakeledger.store``, or a fresh folder inside
``spark.checkpoint.dir`` where that is not set.
"""

from __future__ import annotations

import datetime
import functools
import secrets
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans import (
    analytics,
    approx,
    as_of,
    bronze,
    clustered,
    cube,
    current,
    export,
    gold,
    incremental,
    models,
    quality,
    refresh,
    silver,
    star,
    summaries,
    synth,
    upkeep,
)
from lakeledger.sources import catalog, csv_files
from lakeledger.streaming import jobs as stream_jobs
from lakeledger.streaming import lakehouse as stream_lakehouse
from lakeledger.streaming import sources as stream_sources
from lakeledger.sources.landed import LINE_KEY, TABLES, distinct_lines, read_landed, read_manifest
from lakeledger.sources.store import Staged, TableStore, checkpoint_root

STORE_SETTING = "spark.lakeledger.store"
FORMAT_SETTING = "spark.lakeledger.format"
# "false" declares the CSV drops free of line breaks within quotes, so that tasks share large files.
BREAKS_SETTING = "spark.lakeledger.quotedBreaks"
# Key of the customer codes in shared files. Where it is not set, each run draws one, so codes of different runs can't be matched.
SECRET_SETTING = "spark.lakeledger.exportSecret"
SCHEMAS_SETTING = "spark.lakeledger.schemas"  # prefix of the schemas under which refreshed tables get SQL names


def landed(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three landed tables of ``folder`` by table name."""
    return {t: read_landed(spark, folder, t) for t in TABLES}


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, inside the cluster's checkpoint folder."""
    return f"{checkpoint_root(spark)}/lakeledger/{name}-{uuid.uuid4().hex[:12]}"


def run_store(spark: SparkSession, name: str) -> TableStore:
    """The table store at ``spark.lakeledger.store``, or a fresh one for this run where that is not set.

    With the setting, tables outlive the session: later runs find them, load only what is new and resume what was stopped.
    """
    root = spark.conf.get(STORE_SETTING, None) or scratch_folder(spark, name)
    return TableStore(spark, root, spark.conf.get(FORMAT_SETTING, "parquet"))


def _schemas(spark: SparkSession) -> str | None:
    return spark.conf.get(SCHEMAS_SETTING, None)


def _publish(store: TableStore, *layers: str) -> None:
    """Publishes the refreshed tables of some layers where ``spark.lakeledger.schemas`` is set."""
    if (prefix := _schemas(store.spark)) is not None:
        catalog.publish(store, [t for t in refresh.PUBLISHED if t[0] in layers], prefix)


def _publish_snapshots(store: TableStore) -> None:
    if (prefix := _schemas(store.spark)) is not None:
        catalog.publish(store, [("bronze", t, t) for t in TABLES], prefix)


def _untyped(store: TableStore, spark: SparkSession, folder: str, table: str) -> Staged:
    """Stages the report of values that fail typing, with ``table``'s part made anew."""
    failures = silver.typing_failures(bronze.history_rows(read_landed(spark, folder, table), table), table)
    if store.exists("silver", "typing_failures"):
        failures = failures.unionByName(store.read("silver", "typing_failures").filter(F.col("table_name") != table))
    return store.stage(failures, "silver", "typing_failures")


def stored(layer: str, table: str, newest: tuple[str, ...] = (), typing_report: bool = False):
    """Makes a job write its result as ``layer.table`` and return the stored rows.

    ``newest`` columns sort the rows read back, greatest first. With ``typing_report``, the values that fail typing on the way into
    the table are committed together with it, as ``silver.typing_failures``.
    ``job.plan`` is the job without the write, for jobs that build on it.
    """
    def wrap(plan: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @functools.wraps(plan)
        def job(spark: SparkSession, folder: str) -> DataFrame:
            store = run_store(spark, table)
            staged = [store.stage(plan(spark, folder), layer, table)]
            if typing_report:
                staged.append(_untyped(store, spark, folder, table))
            store.commit_staged(staged)
            rows = store.read(layer, table)
            return rows.orderBy(*(F.col(c).desc_nulls_last() for c in newest)) if newest else rows

        job.plan = plan
        return job

    return wrap


# -- silver and gold over the full bronze history ---------------------------

def bronze_history(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Bronze history of every table as a plan: one row per distinct landed line."""
    land = landed(spark, folder)
    return {t: bronze.history_rows(df, t) for t, df in land.items()}


def silver_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Silver customers, orders and sales over every landed line of ``folder``."""
    b = bronze_history(spark, folder)
    customers = silver.silver_customers(b["customers"])
    orders = silver.silver_orders(b["orders"], customers)
    sales = silver.silver_sales(b["sales"], orders)
    return {"customers": customers, "orders": orders, "sales": sales}


@stored("silver", "customers", typing_report=True)
def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with a number, names upper-cased, signup dates typed."""
    return silver_tables(spark, folder)["customers"]


@stored("silver", "orders", typing_report=True)
def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders joined to every customer row with the same number."""
    return silver_tables(spark, folder)["orders"]


@stored("silver", "sales", typing_report=True)
def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales joined to every silver order row with the same order id."""
    return silver_tables(spark, folder)["sales"]


def _cube(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """What the gold tables are summed up from: silver sales before they are multiplied."""
    def lines(table: str, by: str) -> DataFrame:
        return distinct_lines(read_landed(spark, folder, table).select(*cube.COLUMNS[table], *LINE_KEY), by=[by])

    return cube.sales_cube(lines("orders", "order_id"), lines("sales", "order_id")), cube.customer_names(lines("customers", "customer_id"))


@stored("gold", "customer_ltv")
def customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, dates, products and CLV per customer number and name."""
    return cube.customer_ltv(*_cube(spark, folder))


@stored("gold", "product_performance")
def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, rows, mean price, discounts and popularity rank per product text."""
    return cube.product_performance(*_cube(spark, folder))


@stored("gold", "daily_sales_summary", ("order_date",))
def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, rows, customers, mean price and discounts per order date, newest first."""
    return cube.daily_sales_summary(*_cube(spark, folder))


@stored("gold", "high_value_customers")
def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customers with the highest revenue."""
    return gold.high_value_customers(customer_ltv.plan(spark, folder))


# -- current tables ----------------------------------------------------------

@stored("current", "orders_current")
def orders_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order from its most advanced landed version."""
    return current.orders_current(read_landed(spark, folder, "orders"))


@stored("current", "customers")
def customers_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer number and name key from the latest landed line."""
    return current.customers_current(read_landed(spark, folder, "customers"))


@stored("current", "sales")
def sales_current(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per sale id from its first landed line."""
    return current.sales_current(read_landed(spark, folder, "sales"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 customer history kept in a stored table, merged 120 load dates at a time."""
    store = run_store(spark, "customer-history")
    return incremental.merge_customer_history(store, read_landed(spark, folder, "customers"), dates_per_merge=120)


@stored("current", "curated_sales")
def curated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales with their current order and, when unambiguous, the customer's country."""
    return current.curated_sales(
        sales_current.plan(spark, folder), orders_current.plan(spark, folder), customers_current.plan(spark, folder)
    )


def sales_clustered_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stores curated sales so that filters on a date or a customer number skip most files, and lists each sale's file."""
    store = run_store(spark, "clustered")
    clustered.write_clustered(store, curated_sales.plan(spark, folder))
    return clustered.sale_files(store)


def sales_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Sales facts with customer, product and calendar dimensions, resolved through their keys."""
    store = run_store(spark, "star")
    star.build_star(store, curated_sales.plan(spark, folder), orders_current.plan(spark, folder),
                    current.customer_history(read_landed(spark, folder, "customers")))
    return star.read_star(store)


# -- analytics ---------------------------------------------------------------

def net_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, sales, discounts and cancelled sales per sale date."""
    return analytics.net_revenue_daily(curated_sales.plan(spark, folder))


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, sales and customers per customer country and sale month."""
    return analytics.revenue_by_country_month(curated_sales.plan(spark, folder))


def product_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, units and sales per product and sale date."""
    return analytics.product_daily_revenue(curated_sales.plan(spark, folder))


def rolling_7day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net revenue with trailing seven-day sum and mean over every calendar day."""
    return analytics.rolling_7day_revenue(net_revenue_daily(spark, folder))


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend scores 1 to 5 per customer number."""
    return analytics.customer_rfm_segments(curated_sales.plan(spark, folder))


def customer_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of net revenue held by each tenth of customers ranked by spend."""
    return analytics.customer_revenue_concentration(curated_sales.plan(spark, folder))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order's place in its customer's history and days since the previous."""
    return analytics.customer_order_gaps(orders_current.plan(spark, folder))


def cumulative_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running net spend per customer number, sale by sale."""
    return analytics.cumulative_customer_spend(curated_sales.plan(spark, folder))


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The three products with the highest net revenue in each country."""
    return analytics.top_products_per_country(curated_sales.plan(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per first-order month and months since."""
    return analytics.monthly_cohort_retention(orders_current.plan(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers with two or more orders per first-order month."""
    return analytics.repeat_purchase_rate(orders_current.plan(spark, folder))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders per status and order month."""
    return analytics.order_status_funnel(orders_current.plan(spark, folder))


def cancellation_rate_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of current orders cancelled per product and order month."""
    return analytics.cancellation_rate_by_product_month(orders_current.plan(spark, folder))


def price_quantiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank price quantiles per product."""
    return analytics.price_quantiles_by_product(orders_current.plan(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are bought by the same customers."""
    return analytics.product_affinity(orders_current.plan(spark, folder))


def coupon_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, cancellations, mean price and dates per coupon code."""
    return analytics.coupon_usage_summary(orders_current.plan(spark, folder))


def orders_before_signup(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders dated before their customer's signup date."""
    return analytics.orders_before_signup(orders_current.plan(spark, folder), customers_current.plan(spark, folder))


def discount_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales by whole percentage of discount in total."""
    return analytics.discount_rate_histogram(sales_current.plan(spark, folder))


def multi_sale_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that two or more current sales refer to."""
    return analytics.multi_sale_orders(sales_current.plan(spark, folder))


def sales_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales whose total differs from quantity times price of their order."""
    return analytics.sales_order_reconciliation(sales_current.plan(spark, folder), orders_current.plan(spark, folder))


@stored("gold", "customer_ltv_current")
def customer_ltv_current(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue, orders, dates, products and CLV per customer number on current data."""
    return analytics.customer_ltv_current(curated_sales.plan(spark, folder))


def top_customers_current(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 customer numbers with the highest net revenue on current data."""
    return analytics.top_customers_current(customer_ltv_current.plan(spark, folder))


def customer_changes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New and changed customers per load date, from the type-2 history."""
    return analytics.customer_changes_daily(current.customer_history(read_landed(spark, folder, "customers")))


def sampled_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per product estimated from a reproducible 1% sample."""
    return analytics.sampled_product_revenue(curated_sales.plan(spark, folder))


# -- quality -------------------------------------------------------------------

@stored("quality", "quarantine_orders")
def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order values that are missing, unparseable, out of range or unknown, by line."""
    return quality.quarantine_orders(read_landed(spark, folder, "orders"))


@stored("quality", "quarantine_sales")
def quarantine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sale values that are missing, unparseable or negative, by line."""
    return quality.quarantine_sales(read_landed(spark, folder, "sales"))


@stored("quality", "quarantine_customers")
def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer values that are missing, malformed or padded, by line."""
    return quality.quarantine_customers(read_landed(spark, folder, "customers"))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest value per landed column."""
    return quality.null_profile(landed(spark, folder))


def repeat_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows, distinct lines and distinct contents per table."""
    return quality.repeat_profile(landed(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per table and days between business date and load date."""
    return quality.late_arrival_profile(landed(spark, folder))


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose order id names no landed order."""
    return quality.orphan_sales(read_landed(spark, folder, "sales"), read_landed(spark, folder, "orders"))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer number no landed customer row has."""
    return quality.orphan_orders(read_landed(spark, folder, "orders"), read_landed(spark, folder, "customers"))


def orders_without_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Landed orders no sale refers to, with their most advanced status."""
    return quality.orders_without_sale(read_landed(spark, folder, "orders"), read_landed(spark, folder, "sales"))


def shared_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer numbers held by two or more person names."""
    return quality.shared_customer_ids(
        read_landed(spark, folder, "customers"), read_landed(spark, folder, "orders")
    )


def sale_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines that break the final, tax or discount identities."""
    return quality.sale_amount_check(read_landed(spark, folder, "sales"))


def landing_file_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Hours until each table's last arrival per load date."""
    return quality.landing_file_freshness(read_manifest(spark, folder))


def drop_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Tables, files and last arrival per load date."""
    return quality.drop_completeness(read_manifest(spark, folder))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Header check, landed versus declared lines and landing number per manifest row."""
    return quality.landing_file_audit(read_manifest(spark, folder), landed(spark, folder))


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct header per table with counts, dates and expectation flags."""
    return quality.header_variants(read_manifest(spark, folder))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between consecutive landed versions of orders."""
    return quality.order_status_transitions(read_landed(spark, folder, "orders"))


def late_data_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Orders known by the next day's drop versus in the end, per order date."""
    return quality.late_data_restatement(read_landed(spark, folder, "orders"))


# -- stateful jobs: bronze, refreshes, merges, exports ------------------------

def open_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per load date, all orders known by then by their status at that time."""
    return as_of.open_orders_daily(read_landed(spark, folder, "orders"))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per sale month as known at its close and now, with late sales and status changes apart."""
    return as_of.month_close_restatement(sales_current.plan(spark, folder), read_landed(spark, folder, "orders"))


def _latest_common_date(land: dict[str, DataFrame]) -> str:
    """The latest load date on which customers, orders and sales all landed."""
    common = None
    for df in land.values():
        d = df.select("load_date").distinct()
        common = d if common is None else common.join(d, "load_date")
    return common.agg({"load_date": "max"}).first()[0]


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of the orders drop into bronze, for the latest date on which all tables landed."""
    orders = read_landed(spark, folder, "orders")
    day = _latest_common_date(landed(spark, folder))
    store = run_store(spark, "bronze-ingest")
    bronze.bronze_snapshot(store, orders, "orders", day, read_manifest(spark, folder))
    return store.read("bronze", "orders")


def bronze_from_csv(spark: SparkSession, folder: str, load_date: str | None = None) -> DataFrame:
    """Replaces the bronze tables with one date's CSV drops, ``<folder>/raw/<table>/<load_date>/*.csv``; today's by default.

    If a table has no drop for the date, nothing is replaced.
    """
    day = load_date or datetime.date.today().isoformat()
    drops = {t: csv_files.read_landing(spark, folder, t, day) for t in TABLES}
    store = run_store(spark, "bronze-csv")
    report = bronze.bronze_refresh(store, drops, day)
    _publish_snapshots(store)
    return spark.createDataFrame(report, "table_name string, row_count bigint")


def lakehouse_from_csv(spark: SparkSession, folder: str, load_date: str | None = None) -> DataFrame:
    """Adds one date's CSV drops, today's by default, to the stored bronze history and rebuilds silver and gold.

    If a table has no drop for the date, the stored tables stay as they were.
    """
    day = load_date or datetime.date.today().isoformat()
    breaks = spark.conf.get(BREAKS_SETTING, "true") == "true"
    drops = {t: csv_files.read_landings(spark, folder, t, [day], breaks) for t in TABLES}
    report = refresh.lakehouse_refresh(run_store(spark, "lakehouse-csv"), drops, prefix=_schemas(spark), copies=False)
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


def lakehouse_from_csv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Takes every drop that has landed since the last run into the stored lakehouse and returns daily net revenue.

    ``folder`` is the landing zone. For a query that goes on waiting for drops, see :mod:`lakeledger.streaming.lakehouse`.
    """
    store, checkpoint = _stream_run(spark, "lakehouse-stream")
    stream_lakehouse.start_lakehouse(stream_lakehouse.landing_stream(spark, folder), store, checkpoint).awaitTermination()
    return stream_lakehouse.read_daily_revenue(store)


def bronze_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots all three tables for the latest date on which all three landed."""
    land = landed(spark, folder)
    store = run_store(spark, "bronze-refresh")
    report = bronze.bronze_refresh(store, land, _latest_common_date(land), read_manifest(spark, folder))
    _publish_snapshots(store)
    return spark.createDataFrame(report, "table_name string, row_count bigint")


def bronze_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Appends every landed orders file to a bronze history, committing 100 load dates at a time."""
    store = run_store(spark, "bronze-backfill")
    bronze.bronze_backfill(store, read_landed(spark, folder, "orders"), "orders", dates_per_batch=100)
    return bronze.read_history(store, "orders")


def _backfilled(spark: SparkSession, folder: str, name: str) -> tuple[TableStore, dict[str, DataFrame]]:
    store = run_store(spark, name)
    land = landed(spark, folder)
    for t in TABLES:
        bronze.bronze_backfill(store, land[t], t)
    return store, {t: bronze.read_history(store, t) for t in TABLES}


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze history of all landed files, then the three silver tables rebuilt."""
    store, history = _backfilled(spark, folder, "silver-refresh")
    report = silver.silver_refresh(store, history)
    _publish(store, "silver")
    return spark.createDataFrame(report, "table_name string, row_count bigint, bad_values bigint")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales over all landed rows, then the four gold tables replaced."""
    store, history = _backfilled(spark, folder, "gold-refresh")
    silver.silver_refresh(store, history)
    report = gold.gold_refresh(store, store.read("silver", "sales"))
    _publish(store, "silver", "gold")
    return spark.createDataFrame(report, "table_name string, row_count bigint")


def lakehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of bronze, silver and gold from all landed files."""
    report = refresh.lakehouse_refresh(run_store(spark, "lakehouse"), landed(spark, folder), prefix=_schemas(spark))
    return spark.createDataFrame(report, "layer string, table_name string, row_count bigint")


def lakehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes the lakehouse, publishes its tables under SQL names and returns their data dictionary.

    The schemas are ``lakehouse_bronze``, ``lakehouse_silver`` and ``lakehouse_gold`` unless ``spark.lakeledger.schemas`` names another prefix.
    """
    prefix = _schemas(spark)
    prefix = "lakehouse" if prefix is None else prefix
    refresh.lakehouse_refresh(run_store(spark, "lakehouse"), landed(spark, folder), prefix=prefix)
    return catalog.data_dictionary(spark, [(layer, name) for layer, name, _ in refresh.PUBLISHED], prefix)


def silver_orders_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merges all landed order dates into a stored current-orders table, 120 dates per merge."""
    store = run_store(spark, "orders-merge")
    return incremental.merge_orders(store, read_landed(spark, folder, "orders"), dates_per_merge=120)


def daily_summary_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all landed dates to a stored daily summary, 200 load dates per step."""
    store = run_store(spark, "daily-incremental")
    return incremental.apply_daily_summary(store, landed(spark, folder), dates_per_step=200)


def gold_incremental_refresh(spark: SparkSession, folder: str, until: str = "2026-12-31") -> DataFrame:
    """Changed rows per gold table once the lines landed after ``until`` reach silver and gold that held the earlier ones."""
    store, land = run_store(spark, "gold-upkeep"), landed(spark, folder)
    upkeep.refresh_from_new_lines(store, {t: rows.filter(F.col("load_date") <= until) for t, rows in land.items()})
    before = {t: upkeep.read_gold(store, t) for t in refresh.GOLD_TABLES}
    upkeep.refresh_from_new_lines(store, land)
    return upkeep.gold_changes(before, {t: upkeep.read_gold(store, t) for t in refresh.GOLD_TABLES})


def curated_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exports curated sales into a month-partitioned folder of this run."""
    out = f"{run_store(spark, 'export').root}/curated_sales"
    return export.curated_sales_export(curated_sales.plan(spark, folder), out)


def shareable_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """All sales as CSV for outside analysts, with codes instead of customer numbers."""
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return export.shareable_sales_export(curated_sales.plan(spark, folder).checkpoint(), f"{scratch_folder(spark, 'shared')}/sales", secret)


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the landed customers' data columns as headered CSV and reads them back."""
    cols = ["customer_id", "name", "email", "country", "signup_date"]
    out = f"{scratch_folder(spark, 'csv')}/customers"
    return csv_files.csv_roundtrip(read_landed(spark, folder, "customers").select(cols), out)


# -- streaming jobs: the landed tables consumed as streams of files -----------

def _stream_run(spark: SparkSession, name: str) -> tuple[TableStore, str]:
    store = run_store(spark, name)
    return store, f"{store.root}/_checkpoint/{name}"


def bronze_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams landed orders files into a bronze history, exactly once per file."""
    store, cp = _stream_run(spark, "bronze-stream")
    stream = stream_sources.landed_stream(spark, stream_sources.table_path(folder, "landed_orders"), "orders")
    target = f"{store.root}/bronze_orders"
    stream_jobs.start_bronze_stream(stream, "orders", target, cp).awaitTermination()
    return stream_jobs.read_bronze_stream(spark, target)


def streaming_sale_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Streams landed sales into a deduplicated table, first arrival winning."""
    store, cp = _stream_run(spark, "sale-dedup")
    stream = stream_sources.landed_stream(spark, stream_sources.table_path(folder, "landed_sales"), "sales")
    target = f"{store.root}/sales_dedup"
    stream_jobs.start_sale_dedup(stream, target, cp).awaitTermination()
    return stream_jobs.read_sale_dedup(spark, target)


def streaming_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Streams landed order versions into the current orders table with per-batch upserts."""
    store, cp = _stream_run(spark, "order-upsert")
    stream = stream_sources.landed_stream(spark, stream_sources.table_path(folder, "landed_orders"), "orders")
    stream_jobs.start_order_upsert(stream, store, cp).awaitTermination()
    return stream_jobs.read_order_upsert(store)


def streaming_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Streams landed orders into per-order-date counts with a seven-day lateness allowance."""
    store, cp = _stream_run(spark, "daily-orders")
    stream = stream_sources.landed_stream(spark, stream_sources.table_path(folder, "landed_orders"), "orders")
    stream_jobs.start_daily_orders(stream, store, cp).awaitTermination()
    return stream_jobs.read_daily_orders(store)


def streaming_order_sale_match(spark: SparkSession, folder: str) -> DataFrame:
    """Streams landed sales and orders together and matches those that land within a week of each other."""
    store, cp = _stream_run(spark, "sale-match")
    read = lambda table: stream_sources.landed_stream(spark, stream_sources.table_path(folder, f"landed_{table}"), table)
    sales, matches = f"{store.root}/matched_sales", f"{store.root}/sale_matches"
    stream_jobs.start_sale_dedup(read("sales"), sales, f"{cp}-sales").awaitTermination()
    stream_jobs.start_sale_match(read("sales"), read("orders"), matches, cp).awaitTermination()
    return stream_jobs.read_sale_match(spark, sales, matches)


def landing_arrivals_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the file manifest into hourly arrival counts per table."""
    store, cp = _stream_run(spark, "arrivals")
    manifest = stream_sources.manifest_stream(spark, stream_sources.table_path(folder, "drop_files"))
    windows, first = f"{store.root}/arrival_windows", f"{store.root}/first_landings"
    stream_jobs.start_first_landings(manifest, first, f"{cp}-first").awaitTermination()
    stream_jobs.start_arrivals_hourly(manifest, windows, cp).awaitTermination()
    return stream_jobs.read_arrivals_hourly(spark, windows, first)


# -- approximate statistics --------------------------------------------------------

def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customer numbers per order date."""
    return approx.approx_daily_distinct_customers(read_landed(spark, folder, "orders"))


def active_customers_30d(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers ordered in the 30 days up to each order date, from stored daily summaries."""
    store = run_store(spark, "summaries")
    summaries.add_orders(store, read_landed(spark, folder, "orders"))
    return summaries.active_customers(store)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quartiles and 90th percentile per product."""
    return approx.approx_price_quantiles(read_landed(spark, folder, "orders"))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer numbers holding at least 1% of landed order rows."""
    return approx.approx_heavy_customers(read_landed(spark, folder, "orders"))


# -- models -------------------------------------------------------------------------

def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the cancellation model and stores its coefficients in this run's store."""
    store = run_store(spark, "cancel-model")
    store.replace(models.fit_cancellation_model(orders_current.plan(spark, folder)), "gold", "cancellation_model")
    return store.read("gold", "cancellation_model")


def cancellation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probability of every eligible current order."""
    orders = orders_current.plan(spark, folder)
    return models.score_cancellations(orders, models.fit_cancellation_model(orders))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means segment of each customer on recency, frequency and spend."""
    return models.customer_segments(curated_sales.plan(spark, folder))


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net revenue forecast for four weeks after the last sale date."""
    daily = rolling_7day_revenue(spark, folder).select("day", "net_revenue")
    return models.forecast_daily_revenue(daily)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Landed customer lines grouped into persons by shared emails and keys."""
    return current.customer_identity_clusters(read_landed(spark, folder, "customers"))


# -- synthetic tables sized like the landed ones ----------------------------------

def _sizes_and_year(spark: SparkSession, folder: str) -> tuple[int, int, int, int]:
    land = landed(spark, folder)
    year = int(land["orders"].agg({"load_date": "min"}).first()[0][:4])
    return land["customers"].count(), land["orders"].count(), land["sales"].count(), year


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic customers as landed customer rows, for the landing's first year."""
    n_c, _, _, year = _sizes_and_year(spark, folder)
    return synth.generate_customers(spark, n_c, seed=42, year=year)


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic orders as landed order rows, over synthetic customers."""
    n_c, n_o, _, year = _sizes_and_year(spark, folder)
    customers = synth.customers_indexed(spark, n_c, 42, year)
    return synth.generate_orders(customers, n_c, n_o, seed=42, year=year)


def generate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic sales as landed sale rows, over synthetic orders."""
    n_c, n_o, n_s, year = _sizes_and_year(spark, folder)
    customers = synth.customers_indexed(spark, n_c, 42, year)
    orders = synth.orders_indexed(customers, n_c, n_o, 42, year)
    return synth.generate_sales(orders, n_o, n_s, seed=42)


def seed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Lands synthetic tables, sized like the landed ones, as CSV for the last load date."""
    n_c, n_o, n_s, year = _sizes_and_year(spark, folder)
    day = read_landed(spark, folder, "orders").agg({"load_date": "max"}).first()[0]
    root = f"{scratch_folder(spark, 'seed')}/landing"
    return synth.seed_landing(spark, root, day, (n_c, n_o, n_s), seed=42, year=year)


def silver_typing_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Landed values that become NULL when typed for silver, with file and line."""
    b = bronze_history(spark, folder)
    out = None
    for t in TABLES:
        f = silver.typing_failures(b[t], t)
        out = f if out is None else out.unionByName(f)
    return out


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """First load date of each status per order, with days to ship and to deliver."""
    return analytics.order_fulfilment_times(read_landed(spark, folder, "orders"))


def customer_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with their last net sale, days since it, lifetime net revenue and a 90-day churn flag."""
    return analytics.customer_churn_flags(curated_sales.plan(spark, folder))
