"""Landed retail drops.

A landed table holds what a header-aware CSV reader hands over for one table's
daily drops: every data column as text (an empty field is NULL) plus lineage:
``load_date`` (the drop's date folder), ``source_file`` (the file URI) and
``line_no`` (line in that file; the header is line 1). Rows equal in
(``source_file``, ``line_no``) are copies of one line that landed twice.

Landed tables can come from the CSV landing folders themselves
(:func:`lakeledger.sources.csv_files.read_landing`) or from a columnar image of
them (:func:`read_landed`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Data columns of each landed table, in header order.
DATA_COLUMNS = {
    "customers": ["customer_id", "name", "email", "country", "signup_date"],
    "orders": [
        "order_id",
        "customer_id",
        "order_date",
        "product",
        "quantity",
        "price",
        "order_status",
        "coupon_code",
    ],
    "sales": [
        "sale_id",
        "order_id",
        "sale_date",
        "total_amount",
        "discount",
        "tax",
        "final_amount",
    ],
}

LINEAGE_COLUMNS = ["load_date", "source_file", "line_no"]
LINE_KEY = ["source_file", "line_no"]
TABLES = ("customers", "orders", "sales")

# Order files gain the coupon_code column from this load date on.
COUPON_FROM = "2026-07-01"

# Column that names each table's row entity.
ENTITY_KEY = {"customers": "customer_id", "orders": "order_id", "sales": "sale_id"}
# Key columns of each table that joins and filters use.
JOIN_KEYS = {"customers": ["customer_id"], "orders": ["order_id", "customer_id"], "sales": ["sale_id", "order_id"]}
# Business date of each table's rows.
BUSINESS_DATE = {"customers": "signup_date", "orders": "order_date", "sales": "sale_date"}


def expected_header_column(table_col: F.Column, load_date_col: F.Column) -> F.Column:
    """Expected header for rows that name their table and load date."""
    orders_base = ",".join(DATA_COLUMNS["orders"][:-1])
    return (
        F.when(table_col == "customers", F.lit(",".join(DATA_COLUMNS["customers"])))
        .when(table_col == "sales", F.lit(",".join(DATA_COLUMNS["sales"])))
        .when(
            table_col == "orders",
            F.when(load_date_col >= F.lit(COUPON_FROM), F.lit(orders_base + ",coupon_code"))
            .otherwise(F.lit(orders_base)),
        )
    )


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Columnar image of one landed table (``landed_<table>``) in ``folder``."""
    return spark.read.parquet(landed_path(folder, f"landed_{table}"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of landed files (``drop_files``): one row per landing of a file."""
    return spark.read.parquet(landed_path(folder, "drop_files"))


def distinct_lines(landed: DataFrame, by: list[str] | None = None, prunable: bool = False,
                   keys: list[str] | None = None) -> DataFrame:
    """One row per landed line: drops the copies of files that landed twice.

    Copies of a line are equal in every column. Two ways to keep one of each:

    * default: a plain ``distinct`` over the columns present, a hash
      aggregation keyed on the row. Use it after projecting to the columns
      that are needed, since nothing above a distinct can prune columns.
    * ``prunable``: ``dropDuplicates`` on (``source_file``, ``line_no``),
      which keeps ``first`` of every other column. Columns that later steps
      never use are pruned all the way to the scan, at the price of a
      sort-based aggregation for text. Use it for shared inputs such as the
      bronze history, whose consumers each need different columns. ``keys``
      adds columns that copies share to the grouping, so filters and joins
      on them are pushed below the deduplication.

    ``landed`` must hold ``source_file`` and ``line_no``. With ``by``, rows are
    hash-partitioned on those columns first (copies share them), so a
    following aggregation or join on them reuses this shuffle.
    """
    missing = [c for c in LINE_KEY if c not in landed.columns]
    if missing:
        raise ValueError(f"distinct_lines needs the line key columns, missing {missing}")
    if by:
        landed = landed.repartition(*by)
    if prunable:
        group = list(dict.fromkeys([*(by or []), *(keys or []), *LINE_KEY]))
        return landed.dropDuplicates(group)
    return landed.distinct()


def file_sizes(landed: DataFrame) -> DataFrame:
    """Per load date and file its ``rows`` and its distinct ``lines``; they differ where lines landed twice.

    Line numbers are gathered in bitmaps, so tasks shuffle a few kilobytes per file instead of its line numbers.
    """
    line = F.col("line_no").cast("bigint")
    numbers = landed.select("load_date", "source_file", F.bitmap_bucket_number(line).alias("_bucket"), F.bitmap_bit_position(line).alias("_bit"))
    parts = numbers.groupBy("load_date", "source_file", "_bucket").agg(
        F.count("*").alias("rows"), F.bitmap_count(F.bitmap_construct_agg("_bit")).alias("lines"))
    return parts.groupBy("load_date", "source_file").agg(F.sum("rows").alias("rows"), F.sum("lines").alias("lines"))


def split_by_file(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of all files but those in ``files``, and the lines of those. ``files`` has a row or so per file, so it is sent to every task."""
    named = F.broadcast(files.select(F.col("source_file").alias("_file")).distinct())
    same = F.col("source_file").eqNullSafe(F.col("_file"))
    return lines.join(named, same, "left_anti"), lines.join(named, same, "left_semi")


def with_data_columns(landed: DataFrame, table: str) -> DataFrame:
    """Adds NULL text columns for data columns the drop lacks (older headers)."""
    missing = [c for c in DATA_COLUMNS[table] if c not in landed.columns]
    return landed.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else landed
