"""Periodic runs against a brute-force search, over sequences made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeledger.llm import repetition


def slow_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def sequences():
    r = random.Random(5)
    yield from ([], [1], [1, 1], [7] * 40, [1, 2] * 30, [1, 2, 1, 2, 1, 2, 1] * 2)
    for _ in range(400):
        words: list[int] = []
        while len(words) < r.randint(0, 90):
            part = [r.randrange(3) for _ in range(r.randint(1, 8))] * r.randint(1, 7)
            words += words[-r.randint(1, len(words)):] if words and r.random() < 0.4 else part
        yield words


@pytest.mark.parametrize("least", [1, 12])
def test_runs_match_brute_force(least):
    for words in sequences():
        assert [tuple(r) for r in repetition.runs(np.array(words, np.int64), least).tolist()] == slow_runs(words, least)


def slow_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_in_one_batch_and_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("lakeledger.llm.words.BLOCK_BYTES", 16)
    texts = ["", None, " \t\n", "a " * 50, "é x " * 9, "one two three\n" * 8 + "end", "plain words only", "a " * 50, "w" * 99]
    texts += [" ".join(map(str, s)) for s in sequences()]
    found = repetition._searched([(t or "").encode() for t in texts]).to_pylist()
    for text, got in zip(texts, found):
        words = [w.decode() for w in (text or "").encode().split()]
        want = slow_runs(words, 12)
        assert [tuple(r.values()) for r in got["runs"]] == want
        assert got["collapsed"] == slow_collapsed(words, want)


def test_columns_stay_and_clashing_ones_are_replaced(spark):
    docs = spark.createDataFrame([(1, "x y " * 10, "old", 3), (1, "x y " * 10, "old", 3), (None, None, None, None)],
                                 "doc_id long, text string, runs string, start int")
    found = repetition.with_runs(docs)
    assert found.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    rows = sorted(found.collect(), key=str)
    assert [(r.collapsed, [tuple(x) for x in r.runs]) for r in rows] == [("x y", [(0, 20, 2)])] * 2 + [("", [])]
    assert repetition.with_runs(docs.limit(0)).count() == 0
