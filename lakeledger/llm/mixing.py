"""Mixing sources to target weights by Pfair scheduling.

Each source's rows are shuffled and cut into blocks; the mixture is a sequence of slots, one block each. In an ideal mixture every
source flows in at its exact weight, and once a source has run out the others share its part. That gives each block a window:
it is released in the slot in which its flow begins, and due when its flow ends. In every slot the released block with the
earliest deadline comes next. All blocks meet their deadlines, as the ideal mixture does, so at any point each source is less than one block
from its exact target.

Only the number of blocks matters to the schedule, not that of rows: the calling process plans about ``SLOTS`` slots and one
more for each source.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1 << 17
TEMPERATURE = 0.5  # default weights: row counts to this power
BUCKETS = 1 << 14  # of the shuffle order, ranked apart from each other


def windows(blocks: list[int], weights: list[int]) -> list[tuple[int, int, int]]:
    """Release slot, deadline and source of every block, given each source's blocks and weight. Exact for whole weights."""
    order = sorted(range(len(blocks)), key=lambda s: Fraction(blocks[s], weights[s]))  # in which sources run out
    ends = [blocks[s] / weights[s] for s in order]
    gone = [0, *accumulate(blocks[s] for s in order)]
    left = [sum(weights)]
    for s in order:
        left.append(left[-1] - weights[s])

    found = []
    for source, (count, weight) in enumerate(zip(blocks, weights)):
        begun = 0
        for block in range(1, count + 1):
            # How many sources have run out when this block has flowed in; a rounded guess is set right by whole numbers.
            n = bisect_right(ends, block / weight)
            while n < len(order) and blocks[order[n]] * weight <= block * weights[order[n]]:
                n += 1
            while n and blocks[order[n - 1]] * weight > block * weights[order[n - 1]]:
                n -= 1
            flowed = gone[n] * weight + block * left[n]  # by then, in slots times weight
            found.append((begun, -(-flowed // weight), source))
            begun = flowed // weight
    return found


def schedule(blocks: list[int], weights: list[int]) -> list[list[int]]:
    """The slots of each source's blocks: in every slot the released block with the earliest deadline, equal ones by source."""
    slots: list[list[int]] = [[] for _ in blocks]
    waiting, released = sorted(windows(blocks, weights), reverse=True), []
    for slot in range(len(waiting)):
        while waiting and waiting[-1][0] <= slot:
            heapq.heappush(released, waiting.pop()[1:])
        slots[heapq.heappop(released)[1]].append(slot)
    return slots


def whole(weights: list[float]) -> list[int]:
    """Whole numbers in the exact proportions of ``weights``."""
    exact = [Fraction(w) for w in weights]
    common = lcm(*(w.denominator for w in exact))
    return [int(w * common) for w in exact]


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", key: str = "doc_id",
          seed: int = 0, position: str = "mix_position", slots: int = SLOTS) -> DataFrame:
    """Adds each row's place in the mixture as column ``position`` (unique, with gaps where a source's last block isn't full).

    A block has as many rows as spread all rows over ``slots`` slots, one at least. ``weights`` maps sources to target weights above
    0; by default a source weighs its row count to the power ``TEMPERATURE``, and a source that is missing from ``weights`` as much
    as the lightest. NULL is a source of its own. Rows are shuffled within their source by a hash of ``key`` and ``seed``; rows
    with equal keys stay next to each other. All rows and columns are kept; a column named like ``position`` is replaced.
    """
    spark = docs.sparkSession
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    names = docs.select(F.col(source).alias("source"), F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BUCKETS)).alias("bucket"))
    sizes = names.groupBy("source", "bucket").agg(F.count("*").alias("n")).checkpoint()
    rows = {r.source: r.n for r in sizes.groupBy("source").agg(F.sum("n").alias("n")).collect()}  # one row per source
    if weights is None:
        weights = {s: n**TEMPERATURE for s, n in rows.items()}
    lightest = min(weights.values(), default=1)
    size = max(1, -(-sum(rows.values()) // slots))
    order = sorted(rows, key=lambda s: (s is not None, s))
    plan = schedule([-(-rows[s] // size) for s in order], whole([weights.get(s, lightest) for s in order]))
    # As many numbers as there are slots, each source's in one row.
    places = F.broadcast(spark.createDataFrame([(s, i, p) for i, (s, p) in enumerate(zip(order, plan))],
                                               "source string, number int, slots array<int>")).alias("p")

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).alias("b")
    before = before.join(places, F.col("b.source").eqNullSafe(F.col("p.source"))).select("number", "bucket", "before")

    kept = [c for c in docs.columns if c != position]
    own = docs.select(F.struct(*kept).alias("row"), F.col(source).alias("source"), F.col(key).alias("key")).alias("r")
    own = own.join(places, F.col("r.source").eqNullSafe(F.col("p.source"))).select("row", "key", "number").withColumn(
        "hash", F.xxhash64("key", F.lit(seed))).withColumn("bucket", F.pmod("hash", F.lit(BUCKETS)))
    within = Window.partitionBy("number", "bucket").orderBy("hash", "key")
    # Rows are shuffled once: the window and the join deal them by the same columns.
    ranked = own.withColumn("rank", F.row_number().over(within)).join(before, ["number", "bucket"])
    at = F.col("before") + F.col("rank") - 1
    placed = ranked.select("row", "number", at.alias("at")).join(places.select("number", "slots"), "number")
    slot = F.get("slots", F.expr(f"int(at div {size})")).cast("long")
    return placed.select("row.*", (slot * size + F.col("at") % size).alias(position))
