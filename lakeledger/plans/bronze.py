"""Bronze layer: landed drops kept as text, with lineage.

``bronze_snapshot`` replaces a table with one load date's drop (the daily
snapshot). ``bronze_backfill`` keeps an append-only history of every landed
file, loading each file once and resuming cleanly after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.sources.landed import (
    DATA_COLUMNS,
    JOIN_KEYS,
    LINE_KEY,
    TABLES,
    distinct_lines,
    file_sizes,
    split_by_file,
    with_data_columns,
)
from lakeledger.sources.store import TableStore


def date_has_coupon(manifest: DataFrame, load_date: str) -> bool:
    """Whether any orders file of ``load_date`` carries a coupon_code column."""
    hit = manifest.filter(
        (F.col("table_name") == "orders")
        & (F.col("load_date") == load_date)
        & F.array_contains(F.split("header", ","), "coupon_code")
    )
    return not hit.isEmpty()


def snapshot_rows(landed: DataFrame, table: str, load_date: str,
                  columns: list[str] | None = None) -> DataFrame:
    """One row per landed line of ``load_date``: data text as landed plus lineage.

    A file that landed twice under one name is read once; repeated lines and
    re-sent files stay. ``columns`` restricts the data columns to the date's
    header (orders files before mid-2026 have no coupon_code).
    """
    cols = columns or DATA_COLUMNS[table]
    day = with_data_columns(landed, table).filter(F.col("load_date") == F.lit(load_date))
    return distinct_lines(day.select(*cols, "load_date", "source_file", "line_no")).select(
        *cols, F.lit(load_date).alias("load_date"), "source_file"
    )


def bronze_snapshot(store: TableStore, landed: DataFrame, table: str, load_date: str,
                    manifest: DataFrame | None = None, run_id: str | None = None) -> int:
    """Replaces bronze ``table`` with ``load_date``'s rows; returns the row count.

    A date without rows is an error and leaves the stored table unchanged.
    """
    cols = list(DATA_COLUMNS[table])
    if table == "orders" and manifest is not None and not date_has_coupon(manifest, load_date):
        cols.remove("coupon_code")
    rows = snapshot_rows(landed, table, load_date, cols)
    return store.replace(rows, "bronze", table, run_id=run_id, require_rows=True)


def bronze_refresh(store: TableStore, landed: dict[str, DataFrame], load_date: str,
                   manifest: DataFrame | None = None, run_id: str | None = None) -> list[tuple]:
    """Snapshots customers, orders and sales for one date, in that order.

    Returns ``(table_name, row_count)`` pairs. A table without files fails the
    run; tables already replaced stay replaced, later ones keep their content.
    """
    return [
        (t, bronze_snapshot(store, landed[t], t, load_date, manifest, run_id))
        for t in TABLES
    ]


HISTORY = "{table}_history"


def history_rows(landed: DataFrame, table: str, copies: bool = True) -> DataFrame:
    """Bronze history shape: every data column (NULL where a header lacks it) plus lineage.

    Files that landed once keep their rows where they are; only files with copied lines are shuffled to drop the copies.
    ``copies`` false declares that no line comes twice, as in lines that are read from the files themselves.
    """
    rows = with_data_columns(landed, table).select(
        *DATA_COLUMNS[table], "load_date", "source_file", F.col("line_no").cast("int")
    )
    if not copies:
        return rows
    once, twice = split_by_file(rows, file_sizes(landed).filter("rows > lines"))
    return once.unionByName(distinct_lines(twice, prunable=True, keys=JOIN_KEYS[table]))


def no_lines(spark: SparkSession, table: str) -> DataFrame:
    """A landed table without lines."""
    columns = [f"{c} string" for c in (*DATA_COLUMNS[table], "load_date", "source_file")]
    return spark.createDataFrame([], ", ".join(columns) + ", line_no int")


def loaded_files(store: TableStore, table: str) -> DataFrame | None:
    name = HISTORY.format(table=table)
    if not store.exists("bronze", name):
        return None
    return store.read("bronze", name).select("source_file").distinct()


def bronze_backfill(store: TableStore, landed: DataFrame, table: str,
                    run_id: str | None = None, dates_per_batch: int | None = None, copies: bool = True) -> int:
    """Appends every not-yet-loaded landed file of ``table`` to its bronze history.

    Files already committed are skipped, so reruns add nothing and a run
    stopped part-way is finished by the next one. With ``dates_per_batch`` the
    new files are committed in chunks of load dates, oldest first, so a long
    backfill keeps its progress. ``copies`` is as in :func:`history_rows`. Returns the number of rows appended.
    """
    name = HISTORY.format(table=table)
    done = loaded_files(store, table)
    new = landed if done is None else split_by_file(landed, done)[0]
    if dates_per_batch is None:
        return store.append(history_rows(new, table, copies), "bronze", name, run_id, skip_empty=True)
    dates = sorted(r.load_date for r in new.select("load_date").distinct().collect())
    added = 0
    for i in range(0, len(dates), dates_per_batch):
        chunk = dates[i:i + dates_per_batch]
        rows = history_rows(new.filter(F.col("load_date").isin(chunk)), table, copies)
        added += store.append(rows, "bronze", name, run_id, note=chunk[-1], skip_empty=True)
    return added


def pending_dates(store: TableStore, landed: DataFrame, name: str) -> list[str]:
    """Load dates with lines that bronze table ``name`` lacks, oldest first.

    Compares the number of distinct lines per file, so a file that lands late in an old date folder, or whose
    lines arrive in pieces, is found. Only lineage columns are read.
    """
    files = file_sizes(landed)
    if store.exists("bronze", name):
        files = files.join(file_sizes(store.read("bronze", name)), ["load_date", "source_file", "lines"], "left_anti")
    # One row per load date: a bounded list.
    return sorted(r.load_date for r in files.select("load_date").distinct().collect())


def unseen_lines(store: TableStore, landed: DataFrame, table: str, name: str, copies: bool = True) -> DataFrame:
    """Distinct lines of ``landed`` that bronze table ``name`` lacks, in the shape of the bronze history.

    All lines of a file share its load date, so only the stored lines of the same dates are compared, and only with files
    of which some lines are stored. ``copies`` is as in :func:`history_rows`.
    """
    rows = history_rows(landed, table, copies)
    if not store.exists("bronze", name):
        return rows
    dates = [r.load_date for r in landed.select("load_date").distinct().collect()]
    known = store.read("bronze", name).filter(F.col("load_date").isin(dates)).select(*LINE_KEY)
    new, begun = split_by_file(rows, known)
    return new.unionByName(begun.join(known, LINE_KEY, "left_anti"))


def read_history(store: TableStore, table: str) -> DataFrame:
    """The bronze history of ``table`` with every current column present."""
    hist = store.read("bronze", HISTORY.format(table=table))
    return with_data_columns(hist, table).select(
        *DATA_COLUMNS[table], "load_date", "source_file", "line_no"
    )


# Reference SQL (DuckDB over the landed tables) for the bronze orders history.
BRONZE_BACKFILL_SQL = """
SELECT order_id, customer_id, order_date, product, quantity, price, order_status, coupon_code,
       load_date, source_file, line_no
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM landed_orders)
"""
