"""Exact and near duplicates against brute-force versions, over rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from lakeledger.llm import exact_dedup, simhash

SCHEMA = "doc_id long, text string, name string, hash string, source string"


def texts():
    """Copies with other whitespace, empty and NULL texts, one hot group, long texts that differ in one character."""
    r = random.Random(3)
    word = lambda: "".join(r.choices("abcdeé", k=r.randint(1, 6)))
    base = [" ".join(word() for _ in range(r.randint(1, 400))) for _ in range(60)]
    rows = base + [t.replace(" ", "\n ") for t in base[:20]] + [base[0]] * 300 + ["", " \t", None]
    rows += ["x" * 9000, "x" * 8999 + "y", "x" * 4096, "x" * 4096 + " " + "x" * 4904]
    return list(enumerate(rows)) + [(None, "alone"), (None, base[1])]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "n", "h", "s") for i, t in rows], SCHEMA)


def test_exact_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT_ROWS", 50)  # so that the hot group takes its own way
    rows = texts()
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    want = sorted(((i, min(g)[2], len(g)) for g in groups.values() for _, _, i in g), key=str)
    found = exact_dedup.exact_duplicates(frame(spark, rows)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == want
    assert len({r.text_sha256 for r in found}) == len(groups)


def test_frequent_and_rare_names_agree(spark, monkeypatch):
    docs = frame(spark, texts())
    plain = {(r.doc_id, r.keep_id) for r in exact_dedup.exact_duplicates(docs).collect()}
    monkeypatch.setattr(exact_dedup, "FREQUENT_ROWS", 1)
    monkeypatch.setattr(exact_dedup, "FREQUENT_SHARE", 1 << 20)
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.exact_duplicates(docs, block_chars=64).collect()} == plain


def test_without_copies_keeps_one_row_each_and_all_columns(spark):
    docs = frame(spark, [(1, "a b"), (2, "ab"), (3, "c"), (3, "c"), (4, None), (5, ""), (6, "d")])
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6]


def test_without_copies_tells_missing_and_repeated_ids_apart_by_text(spark):
    docs = frame(spark, [(None, "x"), (5, "x"), (None, "unique"), (None, "twice"), (None, "tw ice"), (7, "p"), (7, "p"), (7, "q"), (8, "q")])
    kept = sorted(((r.doc_id, r.text.replace(" ", "")) for r in exact_dedup.without_copies(docs).collect()), key=str)
    assert kept == [(5, "x"), (7, "p"), (7, "q"), (None, "twice"), (None, "unique")]


def test_empty_table(spark):
    none = frame(spark, [(1, "a")]).limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.one_per_group(none).columns == none.columns


def slow_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_fingerprint_matches_definition(monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK_BYTES", chunk)
    for _, text in texts() + [(0, "One"), (0, "One TWO"), (0, "É é\x0bA b c")]:
        assert simhash.fingerprint((text or "").encode()) == slow_fingerprint(text)


def test_trie_join_finds_every_close_pair():
    r = np.random.default_rng(1)
    x = r.integers(0, 2**63, 1500, dtype=np.uint64) * np.uint64(2)
    near = x.copy()
    for _ in range(3):
        near ^= np.uint64(1) << r.integers(0, 64, len(x)).astype(np.uint64)
    x = np.unique(np.concatenate([x, near]))
    want = {(i, int(j)) for i in range(len(x)) for j in np.flatnonzero(np.bitwise_count(x ^ x[i]) <= 3) if i < j}
    found = set()
    for side in (x, np.sort(simhash._turned(x))):
        for p, q in simhash.close_pairs(side, None, 0, 0, 3):
            a, b = (side[p], side[q]) if side is x else (simhash._turned(side[p]), simhash._turned(side[q]))
            found |= {tuple(sorted(z)) for z in zip(np.searchsorted(x, a).tolist(), np.searchsorted(x, b).tolist())}
    assert found == want


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_FINGERPRINTS", 8)  # so that the walk is spread over many tasks
    r = random.Random(5)
    rows = [(i, t) for i, t in texts() if i is not None]
    long = [f"w{r.randint(0, 999)}" for _ in range(3000)]
    for k in range(40):  # near copies of a long text
        changed = list(long)
        changed[r.randrange(3000)] = "changed"
        rows.append((1000 + k, " ".join(changed)))
    prints = {i: slow_fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= low < component[i]
            component[i] = min(component[i], low)
    found = {x.doc_id: (x.fingerprint, x.component_id) for x in simhash.near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    kept = simhash.one_per_group(frame(spark, rows))
    assert {x.doc_id for x in kept.collect()} == set(component.values())


def test_one_per_group_tells_missing_and_repeated_ids_apart_by_text(spark):
    # Equal words with other spaces have equal fingerprints, so they are near copies.
    a, b, c, d = "one two three four", "red green blue black", "north south east west", "some quite other words"
    rows = [(1, a), (2, a + " "), (2, b), (None, a), (None, c), (None, c + " "), (None, d), (3, d), (4, "alone"), (4, "alone")]
    kept = simhash.one_per_group(frame(spark, rows))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(((r.doc_id, r.text.strip()) for r in kept.collect()), key=str) == [(1, a), (2, b), (3, d), (4, "alone"), (None, c)]
