"""Bounded samples of labelled rows, from which models are fitted in the calling process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, all of them if there are no more, chosen by a hash of ``key``.

    The same rows are chosen in every run.
    """
    count = rows.count()
    if count <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) < int((1 << 30) * size / count)).limit(2 * size)


def excerpt(text: str, key: str, size: int) -> F.Column:
    """The text, or ``size`` characters from anywhere in it if it is longer; from where depends on a hash of ``key``."""
    first = F.pmod(F.xxhash64(key, F.lit(11)), F.greatest(F.length(text) - size, F.lit(0)) + 1)
    return F.substring(F.col(text), (first + 1).cast("int"), F.lit(size))
