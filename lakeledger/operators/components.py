"""Connected components of a bipartite node-key graph.

Nodes that share a key are linked; components are the transitive closure of
those links. Each node carries a label (initially its own id) and every round
does three set operations:

1. each key takes the smallest label among its nodes (a grouped ``min``,
   combined map-side, so a key shared by millions of nodes is cheap);
2. each node takes the smallest label among its keys;
3. each node jumps to its label's label (pointer jumping), which halves
   distances along long chains.

Only keys that two or more nodes share link anything, so the rounds leave out
all others, and the nodes that have no shared key.

Rounds stop when no label changes. Lineage is cut every round with a
reliable ``checkpoint`` into the cluster's checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Returns ``(node, component)``: the smallest node id in each node's component.

    ``edges`` holds ``(node, key)`` pairs; nodes without keys must still
    appear once with a NULL key.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    shared = pairs.groupBy("k").agg(F.count("*").alias("nodes")).filter("nodes > 1").select("k")
    links = pairs.join(shared, "k").select("n", "k").checkpoint()
    labels = links.select("n").distinct().withColumn("l", F.col("n")).checkpoint()
    while True:
        key_min = links.join(labels, "n").groupBy("k").agg(F.min("l").alias("kl"))
        via_keys = links.join(key_min, "k").groupBy("n").agg(F.min("kl").alias("kl"))
        stepped = labels.join(via_keys, "n", "left").select(
            "n", F.least(F.col("l"), F.coalesce(F.col("kl"), F.col("l"))).alias("l")
        ).checkpoint()  # lets adaptive execution split the label of a very large component below
        parent = stepped.select(F.col("n").alias("l"), F.col("l").alias("pl"))
        jumped = stepped.join(parent, "l", "left").select("n", F.least("l", F.coalesce("pl", "l")).alias("l"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("l", "old"), "n").filter(F.col("l") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            nodes = edges.select(F.col(node).alias("n")).distinct().join(labels, "n", "left")
            return nodes.select(F.col("n").alias(node), F.coalesce("l", "n").alias("component"))
