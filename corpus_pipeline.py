"""Turns raw documents into a training corpus, stage by stage.

Each stage takes the documents that its predecessor kept. :func:`run` writes every stage's result as Parquet under
``spark.checkpoint.dir`` and reads it again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import decontamination, exact_dedup, mixing, simhash, toxicity
from lakeledger.llm.jobs import table, toxicity_chain
from lakeledger.sources.store import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier chain, fitted to the labelled ones, holds for toxic."""
    chain = toxicity_chain(docs, table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.scored(F.col("text"), chain)["toxic"] < toxicity.THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with equal text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's place in the mixture of sources and sorts by it."""
    return mixing.mixed(docs).orderBy("mix_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    path = f"{checkpoint_root(spark)}/lakeledger/corpus-{uuid.uuid4().hex[:12]}"
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{at}")
        docs = spark.read.parquet(f"{path}/{at}")
    return docs
