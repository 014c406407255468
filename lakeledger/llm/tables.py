"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.sources.store import checkpoint_root


def stored(rows: DataFrame) -> DataFrame:
    """Writes rows as Parquet under ``spark.checkpoint.dir`` and reads them again.

    Like ``checkpoint()`` this survives lost executors, but the files are compressed and later steps read only the
    columns they need. The files stay until the folder is cleared.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_root(spark)}/lakeledger/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def kept_rows(docs: DataFrame, doc_id: str, mark: F.Column, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``found`` keeps, with all columns.

    A doc_id may be missing or stand on different texts, so rows are told apart by doc_id and ``mark``, a value computed
    from the text. ``found`` has each such pair once: ``doc_id``, ``mark``, ``repeats`` (its rows) and ``kept``. Of the rows
    of a kept pair one stays.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("doc_id"), mark.alias("mark")).alias("r")

    def joined(rows: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
        same = F.col("r.doc_id").eqNullSafe(F.col("p.doc_id")) & (F.col("r.mark") == F.col("p.mark"))
        return rows.join(pairs.select("doc_id", "mark").alias("p"), same, how)

    rest = joined(rows, found.filter(~F.col("kept")), "left_anti")
    repeated = found.filter("kept and repeats > 1")
    if not repeated.isEmpty():
        rest = joined(rest, repeated, "left_anti").unionByName(
            joined(rest, repeated, "left_semi").dropDuplicates(["doc_id", "mark"]))
    return rest.select("row.*")
