"""Ranked search against a plain scorer, over texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lakeledger.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_ranking(docs, queries, top):
    counted = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counted), sum(size for *_, size in counted)
    holding = Counter(t for _, count, _ in counted for t in count)
    for key, text in queries:
        scored = []
        for doc, count, size in counted:
            norm = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * norm))
                        for t in set(terms(text)) if t in count)
            if score:
                scored.append((-score, doc is None, doc))
        yield from ((key, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:top], 1))


def texts():
    r = random.Random(4)
    words = ["apple", "Apple", "pear", "ÉTÉ", "été", "x1", "rare", "the", "the", "the", "日本", "a_b", "don't"]
    docs = [(i, " ".join(r.choices(words, k=r.randint(1, 40)))) for i in range(300)]
    docs += [(1000 + i, "the apple pie") for i in range(60)]  # all tie
    docs += [(None, "the apple pie"), (5000, None), (5001, ""), (5002, "--"), (7, "rare rare rare")]
    return docs[::-1], [(1, "the apple"), (2, "Rare, été!"), (3, None), (4, "unknown"), (5, "pie"), (5, "pie"), (6, "日本 x1 a b don t")]


@pytest.mark.parametrize("small", [False, True])
def test_ranking_matches_a_plain_scorer(spark, monkeypatch, small):
    if small:  # several blocks of queries and tiles of terms
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 4)
    docs, queries = texts()
    found = lexical_search.ranked(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(queries, "item_id long, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(slow_ranking(docs, queries, 7), key=str)


def test_tiles_agree_with_one_product(spark, monkeypatch):
    import numpy as np
    r = np.random.default_rng(1)
    own = [np.sort(r.choice(50, size, replace=False)) for size in (1, 20, 50)]
    weights = r.integers(0, 40_000, 50)
    tile = lexical_search.QueryTile(own, weights, 3)
    term, column = np.divmod(r.choice(50 * 8, 150, replace=False), 8)
    impact = r.integers(1, 10**6, 150)
    whole = tile.scores(term, column, impact, 8)
    tile.step = 7
    assert (tile.scores(term, column, impact, 8) == whole).all()
    assert whole[2].sum() == (weights[term] * impact).sum()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert lexical_search.ranked(docs.limit(0), queries).count() == 0
    assert lexical_search.ranked(docs, queries.limit(0)).count() == 0
    assert lexical_search.ranked(docs, queries).dtypes == [("item_id", "string"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
