"""The corpus pipeline and jobs over small tables with planted copies, insults and benchmark passages, all made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from lakeledger.llm import jobs
from lakeledger.sources.store import TableStore

WORDS = ["ka", "to", "mi", "ru", "se", "lo", "pa", "ni", "vu", "do"]


def text(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices(WORDS, k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of the tables; documents 0 to 399 are labelled, every fourth of them toxic."""
    r = random.Random(11)
    docs = {i: text(r, 80) + (" blarg hmpf blarg" if i % 4 == 0 else "") for i in range(400)}
    leak = text(r, 30)
    docs[1001] = docs[1].replace(" ", "\n")  # an exact copy but for whitespace
    words = text(r, 400).split()
    docs[1002], docs[1003] = " ".join(words), " ".join(words[:-1] + ["end"])  # near copies
    docs[1004] = f"{text(r, 40)} {leak} {text(r, 40)}"
    docs[1005] = text(r, 60) + " blarg hmpf blarg token=abcdef12345"
    docs[1006] = None
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "xa", "web" if i % 3 else "books") for i, t in docs.items()]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string"),
              "labels": ([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, leak)], "item_id long, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return folder, docs


def test_pipeline_drops_what_is_planted_and_keeps_the_rest(spark, corpus):
    folder, docs = corpus
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact dedup", "near dedup", "decontamination", "source mixing"]
    kept = corpus_pipeline.run(spark, folder).collect()
    clean = {i for i in docs if i < 400 and i % 4} | {1002, 1006}
    assert {r.doc_id for r in kept} == clean
    assert len({r.mix_position for r in kept}) == len(kept)
    assert all(r.text == docs[r.doc_id] for r in kept)


def test_pipeline_takes_empty_tables(spark, corpus, tmp_path):
    folder, _ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_secret_and_language_columns(spark, corpus):
    folder, docs = corpus
    for r in jobs.secrets(spark, folder).collect():
        found = [f"assign:{m.start()}:{m.end()}" for m in re.finditer(r"token=[a-z0-9]{6,}", docs[r.doc_id] or "")]
        assert (r.n_assign, r.n_access, r.n_hex, r.spans) == (len(found), 0, 0, ",".join(found))
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
    for r in jobs.languages(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert r.lang_pred == ("xa" if docs[r.doc_id] else "und")


def test_secrets_are_looked_for_in_new_texts_only(spark, corpus, tmp_path):
    folder, docs = corpus
    spark.conf.set("spark.lakeledger.store", f"{tmp_path}/store")
    try:
        first = jobs.secrets(spark, folder).collect()
        # A made-up credential in a new document, beside all the earlier ones.
        more = spark.read.parquet(f"{folder}/documents.parquet")
        more.union(spark.createDataFrame([(2000, "token=zyxwvu98765", "xa", "web")], more.schema)).write.parquet(f"{tmp_path}/documents.parquet")
        second = jobs.secrets(spark, str(tmp_path)).collect()
        assert sorted(jobs.secrets(spark, str(tmp_path)).collect()) == sorted(second)
        store = TableStore(spark, f"{tmp_path}/store")
    finally:
        spark.conf.unset("spark.lakeledger.store")
    assert sorted(r for r in second if r.doc_id != 2000) == sorted(first)
    assert [r.spans for r in second if r.doc_id == 2000] == ["assign:0:17"]
    assert [c.row_count for c in store.commits("corpus", "secret_ledger")] == [3 * len(set(t or "" for t in docs.values())), 3]
