"""Pick one winning row per key.

``winner_per_key`` keeps, for each key, the row that is greatest (or least) under an ordering of columns. It
is one aggregation with ``max_by`` / ``min_by`` over a struct. Structs with text need a sort-based
aggregation, so tasks sort their rows by key; then every map task pre-reduces its rows before the shuffle: a
key that holds a third of all rows sends one row per task, not a third of the data, to its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def winner_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   columns: list[str], latest: bool = True,
                   extra: list[Column] | None = None) -> DataFrame:
    """One row per ``keys``: ``columns`` of the row that wins under ``order``.

    ``latest=True`` takes the row with the greatest ``order`` tuple, otherwise
    the least. ``extra`` aggregates are computed over all rows of the key.
    """
    pick = F.max_by if latest else F.min_by
    by = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    row = F.struct(*[F.col(c) for c in columns])
    agg = df.groupBy(*keys).agg(pick(row, by).alias("_w"), *(extra or []))
    rest = [c for c in agg.columns if c not in (*keys, "_w")]
    return agg.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns], *rest)
