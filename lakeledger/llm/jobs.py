"""Corpus jobs: each takes a SparkSession and the folder of the corpus tables."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.jobs import run_store
from lakeledger.llm import (
    decontamination,
    exact_dedup,
    language,
    lexical_search,
    licenses,
    mixing,
    secret_ledger,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from lakeledger.sources.store import checkpoint_root

CAPTURED_AT = "2026-07-01T00:00:00Z"
LEDGER = ("corpus", "secret_ledger")  # layer and table of what was scanned for secrets


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its stead, by text without whitespace."""
    found = exact_dedup.exact_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number and the places of the secrets in it.

    The ledger stays in the table store that ``spark.lakeledger.store`` names, so a later run scans only texts that are new to it.
    """
    docs, store = table(spark, folder, "documents"), run_store(spark, "secrets")
    known = store.read(*LEDGER) if store.exists(*LEDGER) else None
    store.append(secret_ledger.scan(docs, ["doc_id"], ledger=known), *LEDGER, skip_empty=known is not None)
    found = secret_ledger.findings(docs, ["doc_id"], store.read(*LEDGER))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *(count(r.kind) for r in secret_ledger.RULES),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mixture in which sources weigh the square root of their size."""
    return mixing.mixed(table(spark, folder, "documents").select("doc_id", "source"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a licence, with the licences and the sentences that state them."""
    return licenses.licensed(table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC files under ``spark.checkpoint.dir`` and lists the records read back."""
    path = f"{checkpoint_root(spark)}/lakeledger/warc-{uuid.uuid4().hex[:12]}"
    warc.write_archives(table(spark, folder, "pages"), path, CAPTURED_AT)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document, tolerating substituted words."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the two thirds of the documents that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.filter(~held_out))
    # Exploding a single value keeps Spark from repeating its expression wherever it is used.
    found = docs.select("doc_id", held_out.alias("held_out"), F.explode(F.array(language.identified(F.col("text"), model))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """The classifier chain fitted to labelled documents: low quality first, then toxic."""
    return toxicity.fit(docs, labels, {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1})


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of each category and whether it is rejected as toxic."""
    docs = table(spark, folder, "documents")
    chain = toxicity_chain(docs, table(spark, folder, "labels"))
    found = docs.select("doc_id", F.explode(F.array(toxicity.scored(F.col("text"), chain))).alias("p"))
    return found.select("doc_id", "p.*", (F.col("p.toxic") >= toxicity.THRESHOLD).alias("rejected"))


def token_sizes(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 4096) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more tokens than a model takes at once.

    ``tokenizer`` is a sentencepiece model file, by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``.
    """
    model = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    text = F.coalesce("text", F.lit(""))
    found = table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counts.token_count(F.col("text"), model).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
