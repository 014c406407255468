"""Exact duplicates by naming blocks.

Whitespace is removed from each text and the rest cut into blocks of fixed size. Sorting the
distinct blocks gives each an integer name. Adjacent names then form pairs, which are sorted
and named in the same way, until every text has one name left. Equal names mean equal texts:
names come from comparing the blocks themselves, not from hashes of them.

Equal blocks must meet to get the same name. Blocks that make up a noticeable share of all rows
would overload a task, so they are found by a count first and named apart: Spark combines
their copies before the shuffle, and the few distinct ones return by a broadcast join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.tables import kept_rows, stored

WHITESPACE = " \t\n\x0b\f\r"
BLOCK_CHARS = 4096
BUCKETS = 1 << 16  # sorted apart from each other when naming
FREQUENT_SHARE = 4096  # a key with over 1/4096 of all rows is frequent, so at most 4096 keys are
FREQUENT_ROWS = 256  # and has more rows than this


def normalised(text: F.Column) -> F.Column:
    """Text without ASCII whitespace; NULL counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c)), WHITESPACE, F.coalesce(text, F.lit("")))


def named(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replaces the ``keys`` columns by ``name``: an integer that rows share exactly if all keys are equal.

    Names are ranks in the sort order of the keys within a hash bucket, so they are the same
    in every run over the same rows. Column ``hash`` is the keys' xxhash64.
    """
    others = [c for c in rows.columns if c not in [*keys, "hash"]]
    hashed = rows
    counts = hashed.groupBy("hash").agg(F.count("*").alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.filter(F.col("n") > max(FREQUENT_ROWS, total // FREQUENT_SHARE)).select("hash")
    if frequent.isEmpty():
        rare = hashed
    else:
        rare = hashed.join(F.broadcast(frequent), "hash", "left_anti")
    order = Window.partitionBy("bucket").orderBy(*keys)
    bucket = F.pmod("hash", F.lit(BUCKETS))
    result = rare.withColumn("bucket", bucket).select(
        *others, (F.shiftleft("bucket", 40) + F.dense_rank().over(order)).alias("name"))
    if rare is hashed:
        return result
    hot = hashed.join(F.broadcast(frequent), "hash", "left_semi")
    # At most FREQUENT_SHARE rows, give or take keys that collide with a frequent one.
    ranks = hot.select("hash", *keys).distinct().withColumn(
        "name", -F.row_number().over(Window.orderBy("hash", *keys)).cast("long"))
    return result.unionByName(hot.join(F.broadcast(ranks), ["hash", *keys]).select(*others, "name"))


def identities(blocks: DataFrame) -> DataFrame:
    """One collision-free identity per document from its blocks.

    ``blocks`` has ``doc`` (any type), ``blocks`` (how many the document has), ``pos`` (from 0),
    ``block`` and its ``hash``. Returns ``doc``, ``level`` and ``name``; two documents are equal exactly if both agree.
    """
    level, done = 0, None
    names = named(blocks, ["block"]).checkpoint()
    while True:
        ready = names.filter("blocks = 1").select("doc", F.lit(level).alias("level"), "name")
        done = ready if done is None else done.unionByName(ready)
        rest = names.filter("blocks > 1")
        if rest.isEmpty():
            return done
        half = F.floor(F.col("pos") / 2)
        pairs = rest.groupBy("doc", ((F.col("blocks") + 1) / 2).cast("long").alias("blocks"), half.alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("right"))
        # Names are never 0, which stands for a missing neighbour.
        pairs = pairs.fillna(0, ["right"]).withColumn("hash", F.xxhash64("left", "right")).checkpoint()
        names = named(pairs, ["left", "right"]).checkpoint()
        level += 1


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Groups rows whose texts are equal apart from ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id`` (doc_id of the row that stays: the
    longest original text, then the smallest doc_id), ``group_size``, ``kept``, ``text_sha256``
    (of the normalised text) and ``repeats`` (rows with the same doc_id and normalised text, 1 where doc_ids are
    unique). NULL text counts as empty. Rows that repeat a doc_id and its text
    count in ``group_size`` and are marked alike. NULL doc_ids sort last.
    """
    body = docs.select(F.col(doc_id).alias("doc_id"), F.length(F.coalesce(text, F.lit(""))).alias("chars"),
                       normalised(F.col(text)).alias("body"))
    cut = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    parts = body.select(F.struct("doc_id", F.sha2("body", 256).alias("sha")).alias("doc"), "chars",
                        F.when(F.col("body") == "", F.array(F.lit(""))).otherwise(cut).alias("parts"))
    blocks = parts.select("doc", "chars", F.size("parts").cast("long").alias("blocks"), F.posexplode("parts").alias("pos", "block"))
    blocks = stored(blocks.withColumn("pos", F.col("pos").cast("long")).withColumn("hash", F.xxhash64("block")))
    rows = blocks.filter("pos = 0").groupBy("doc").agg(F.max("chars").alias("chars"), F.count("*").alias("repeats"))
    found = identities(blocks.drop("chars")).distinct()
    members = rows.join(found, "doc").checkpoint()
    groups = members.groupBy("level", "name").agg(
        F.min(F.struct(-F.col("chars"), F.col("doc.doc_id").isNull(), F.col("doc.doc_id"))).alias("first"),
        F.sum("repeats").alias("group_size")).checkpoint()
    result = members.join(groups, ["level", "name"]).select(
        "doc.doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        F.col("doc.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"), F.col("doc.sha").alias("text_sha256"), "repeats")
    return result.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).drop("copy")


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one row of each group of equal texts, with all columns.

    Rows that repeat both doc_id and text leave one of them. Rows without doc_id, or with the same one, are
    told apart by their texts.
    """
    found = exact_duplicates(docs, doc_id, text).distinct().withColumnRenamed("text_sha256", "mark").checkpoint()
    return kept_rows(docs, doc_id, F.sha2(normalised(F.col(text)), 256), found)
