"""Versioned tables with an append-only commit log.

A replaced table is written to a fresh version folder; only after the write
succeeds is a row appended to the commit log, and readers take the newest
committed version. A failed or interrupted write therefore leaves the previous
version readable. Append tables (bronze history) add one folder per batch and
read the union of committed batches, so a batch that failed half-way is never
seen and is simply redone by the next run.

The log is tiny (one row per commit) and is the only thing read on the driver.
Old version folders are left in place for time travel and audit.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("kind", StringType()),
        StructField("version", StringType()),
        StructField("row_count", LongType()),
        StructField("run_id", StringType()),
        StructField("note", StringType()),
        StructField("committed_at", TimestampType()),
    ]
)


@dataclass(frozen=True)
class Staged:
    """A written but not yet committed version of a table."""

    layer: str
    table: str
    version: str
    path: str
    rows: int
    kind: str = "replace"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path.rstrip("/")


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Layered tables under ``root``: ``<root>/<layer>/<table>/<version>``.

    ``file_format`` is any columnar format that Spark reads and writes, such as ``parquet`` or ``orc``. Give a store the same one
    each time.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.file_format = file_format
        self.root = root.rstrip("/")
        # Commit log rows read once per store and kept up to date by this
        # store's own commits; one store is the single writer of its tables.
        self._log: list | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # -- commit log ---------------------------------------------------------
    def _load_log(self) -> list:
        if self._log is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._log = sorted(rows, key=lambda r: (r.committed_at, r.version))
        return self._log

    def refresh(self) -> None:
        """Forgets the cached commit log, e.g. after another process committed."""
        self._log = None

    def commits(self, layer: str | None = None, table: str | None = None) -> list:
        return [
            c for c in self._load_log()
            if (layer is None or c.layer == layer) and (table is None or c.table_name == table)
        ]

    def commit(self, layer: str, table: str, kind: str, version: str,
               row_count: int, run_id: str | None = None, note: str | None = None) -> None:
        self._append_log([(layer, table, kind, version, int(row_count), run_id, note)])

    def _append_log(self, entries: list[tuple]) -> None:
        """Appends log rows in one file: they become visible together or not at all."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(*e, now) for e in entries]
        (self.spark.createDataFrame(rows, LOG_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.log_path))
        self._load_log().extend(Row(**dict(zip(LOG_SCHEMA.names, r))) for r in rows)

    def exists(self, layer: str, table: str) -> bool:
        return bool(self.commits(layer, table))

    # -- replaced tables ----------------------------------------------------
    def _write(self, df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
        """Writes ``df`` to a new folder and returns its rows, counted from the written files."""
        writer = df.write.mode("errorifexists").option("compression", "zstd")  # keys such as UUIDs hardly shrink with the default codec
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(self.file_format).save(path)
        return self._load(path).count()

    def _load(self, *paths: str) -> DataFrame:
        return self.spark.read.format(self.file_format).option("mergeSchema", len(paths) > 1).load(list(paths))

    def stage(self, df: DataFrame, layer: str, table: str,
              partition_by: list[str] | None = None, kind: str = "replace") -> Staged:
        """Writes a new version (or, with kind ``append``, a new batch) of ``layer.table`` without making it current."""
        version = new_version()
        path = f"{self.table_path(layer, table)}/{'v' if kind == 'replace' else 'batch'}={version}"
        return Staged(layer, table, version, path, self._write(df, path, partition_by), kind)

    def read_staged(self, staged: Staged) -> DataFrame:
        return self._load(staged.path)

    def commit_staged(self, staged: list[Staged], run_id: str | None = None, note: str | None = None) -> None:
        """Makes several staged versions current in one log append (all or none)."""
        self._append_log([(s.layer, s.table, s.kind, s.version, s.rows, run_id, note) for s in staged])

    def replace(self, df: DataFrame, layer: str, table: str,
                run_id: str | None = None, note: str | None = None,
                partition_by: list[str] | None = None, require_rows: bool = False) -> int:
        """Writes ``df`` as the new version of ``layer.table``; returns its rows.

        With ``require_rows``, an empty result raises before the commit, so
        the table keeps its previous version.
        """
        staged = self.stage(df, layer, table, partition_by)
        if require_rows and staged.rows == 0:
            raise FileNotFoundError(f"no rows for {layer}.{table}; the stored table is unchanged")
        self.commit_staged([staged], run_id, note)
        return staged.rows

    def paths(self, layer: str, table: str) -> list[str]:
        """Folders with the current rows of ``layer.table``: its last full version and the batches added since."""
        commits = self.commits(layer, table)
        if not commits:
            raise LookupError(f"table {layer}.{table} has no committed version")
        last = max((i for i, c in enumerate(commits) if c.kind == "replace"), default=0)
        return [f"{self.table_path(layer, table)}/{'v' if c.kind == 'replace' else 'batch'}={c.version}" for c in commits[last:]]

    def read(self, layer: str, table: str) -> DataFrame:
        """Current rows of ``layer.table``."""
        return self._load(*self.paths(layer, table))

    # -- append tables ------------------------------------------------------
    def append(self, df: DataFrame, layer: str, table: str,
               run_id: str | None = None, note: str | None = None, skip_empty: bool = False) -> int:
        """Adds ``df`` as one committed batch of an append-only table.

        With ``skip_empty``, a batch without rows is not committed.
        """
        batch = new_version()
        path = f"{self.table_path(layer, table)}/batch={batch}"
        rows = self._write(df, path)
        if rows or not skip_empty:
            self.commit(layer, table, "append", batch, rows, run_id, note)
        return rows

    def notes(self, layer: str, table: str) -> list[str]:
        return [c.note for c in self.commits(layer, table) if c.note is not None]
