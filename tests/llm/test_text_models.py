"""Language, toxicity, benchmark passages: held-out accuracy and planted cases over made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeledger.llm import decontamination, language, toxicity
from lakeledger.llm.tokens import Words, pieces

SYLLABLES = {"xa": "ka to mi ru se".split(), "yb": "sch ung ver eiß ent".split()}


def sentence(r: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 3))) for _ in range(n))


def test_words_do_not_depend_on_pieces():
    texts = pa.array(["One, two\nthree", None, "", "x" * 50 + " é1 end", "a b c " * 40])
    whole = [(int(r), int(h)) for p in pieces(texts) for w in [Words(*p)] for r, h in zip(w.row, w.hashes())]
    cut = [(int(r), int(h)) for p in pieces(texts, limit=64) for w in [Words(*p)] for r, h in zip(w.row, w.hashes())]
    assert whole == cut
    assert [r for r, _ in whole[:3]] == [0, 0, 0] and len(whole) == 3 + 3 + 120


def test_forward_backward_matches_enumeration():
    r = np.random.default_rng(0)
    scores, steps = r.normal(size=(1, 4, 3)), r.normal(size=(3, 3))
    single, pairs = np.zeros((4, 3)), np.zeros((3, 3))
    for path in itertools.product(range(3), repeat=4):
        p = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            single[t, k] += p
        for a, b in zip(path, path[1:]):
            pairs[a, b] += p
    valid = np.ones((1, 4), bool)
    got, got_pairs = language.forward_backward(scores, valid, steps)
    total = single[0].sum()
    np.testing.assert_allclose(got[0], single / total)
    np.testing.assert_allclose(got_pairs, pairs / total)
    np.testing.assert_allclose(language.marginals(scores, valid, steps)[0], single / total, rtol=1e-5)


def test_language_of_held_out_and_mixed_texts(spark):
    r = random.Random(1)
    rows = [(i, sentence(r, lang, r.randint(3, 90)), lang) for i in range(300) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows + [(-1, None, "xa"), (-2, "kato", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id < 200"))
    mixed = sentence(r, "xa", 200) + " " + sentence(r, "yb", 60)
    odd = spark.createDataFrame([(900, None, "und"), (901, "12 34 – !", "und"), (902, "", "und"), (903, mixed, "xa")], docs.schema)
    found = docs.filter("doc_id >= 200").union(odd).select("lang", language.identified(F.col("text"), model).alias("f")).collect()
    assert sum(x.lang == x.f.lang for x in found) >= len(found) * 0.99
    assert all(0 <= x.f.score <= 1 for x in found)
    assert [x.f.lang for x in found[-4:]] == ["und", "und", "und", "xa"]
    assert 0.6 < found[-1].f.score < 0.9  # a share of the words, not all of them


def test_toxicity_chain_on_held_out_texts(spark):
    r = random.Random(2)
    rows = []
    for i in range(1500):
        toxic, rude = i % 5 == 0, i % 3 == 0
        words = sentence(r, "xa", 60).split() + ["blarg"] * toxic + ["hmpf"] * rude  # made-up insults
        rows.append((i, " ".join(r.sample(words, len(words))), int(rude), int(toxic or rude)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, rude int, toxic int")
    chain = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id < 1000").drop("text"),
                         {"rude": F.col("rude") == 1, "toxic": F.col("toxic") == 1})
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1  # the earlier category's probability
    found = docs.filter("doc_id >= 1000").select("rude", "toxic", toxicity.scored(F.col("text"), chain).alias("p")).collect()
    assert np.mean([(x.p.toxic >= 0.5) == x.toxic and (x.p.rude >= 0.5) == x.rude for x in found]) > 0.97
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.scored(F.col("text"), chain).alias("p")).collect()
    assert empty[0].p == empty[1].p and empty[0].p.toxic < 0.5


def test_decontamination_matches_brute_force(spark):
    r = random.Random(4)
    items = [sentence(r, "xa", n).split() for n in (9, 20, 35, 120)] + [["kato"] * 3]
    docs = []
    for k in range(200):
        words = sentence(r, "xa", r.randint(0, 300)).split()
        if k % 4 == 0:
            copy = list(items[k // 4 % 4])
            for _ in range(int(len(copy) * r.choice([0, 0.1, 0.5]))):
                copy[r.randrange(len(copy))] = "other"
            at = r.randint(0, len(words))
            words[at:at] = copy
        docs.append((k, " ".join(words)))
    want = set()
    for k, text in docs + [(999, None)]:
        words = (text or "").split()
        for i, item in enumerate(items[:4]):
            for size in {min(len(item), decontamination.WINDOW), min(len(item), decontamination.STRETCH)}:
                windows = [(a, b) for a in range(len(item) - size + 1) for b in range(-size, len(words))]
                if any(sum(0 <= b + j < len(words) and words[b + j] == item[a + j] for j in range(size)) >= 0.8 * size for a, b in windows):
                    want.add((k, i))
    frame = spark.createDataFrame(docs + [(999, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, ", ".join(x).upper()) for i, x in enumerate(items)] + [(9, None)], "item_id long, text string")
    for block_chars in (1 << 20, 300):  # one block of items, and several
        found = decontamination.contaminated(frame, bench, block_chars=block_chars).collect()
        assert {(x.doc_id, x.item_id) for x in found} == want
    clean = decontamination.without_benchmark(frame, bench)
    assert {x.doc_id for x in clean.collect()} == ({k for k, _ in docs} | {999}) - {k for k, _ in want}


def leaks(items: list[str], texts: list[str]) -> list[set[int]]:
    """The items found in each text."""
    index, found = decontamination.Index(items), [set() for _ in texts]
    for part in pieces(pa.array(texts, pa.string())):
        words = Words(*part, characters=True)
        for row, item, _, _ in index.overlaps(words.hashes(), words.row, decontamination.SIMILARITY):
            found[row].add(item)
    return found


def test_parts_of_items_and_inserted_words_are_found():
    sizes = (59, 500, 30, 40, 20, 10, 8)
    items = [[f"w{n}x{i}" for i in range(n)] for n in sizes]
    texts = [items[0][:39], items[1][200:239], items[2][7:], *(x[:len(x) // 2] + ["new"] + x[len(x) // 2:] for x in items[3:6]),
             items[4][:9] + items[4][10:], items[0][:12] + ["end"], items[0][:30], items[0][30:]]
    found = leaks([" ".join(x) for x in items], ["before " + " ".join(x) + " after" for x in texts])
    assert found == [{0}, {1}, {2}, {3}, {4}, {5}, {4}, {0}, {0}, {0}]
    assert leaks([" ".join(items[0])], [" ".join(items[0][:10])]) == [set()]


def test_short_items_and_scripts_without_spaces_are_found():
    items = ["Who wrote Hamlet?", "Yes", "水在标准大气压下的沸点是多少摄氏度？", "น้ำเดือดที่กี่องศา", "空の色は何色？", "“Où est–il?”"]
    texts = ["Question: who wrote Hamlet? Answer", "yes!", "yes and no", "问题：水在标准大气压下的沸点是多少摄氏度？一百度。", "ถามน้ำเดือดที่กี่องศาครับ",
             "「空の色は何色」と聞いた", "Où est—il", "who wrote", "Hamlet", "空の色"]
    assert leaks(items, texts) == [{0}, {1}, set(), {2}, {3}, {4}, {5}, set(), set(), set()]


def test_characters_of_scripts_without_spaces_are_words():
    for text, want in (("é1 中文x、ab", ["é1", "中", "文", "x", "ab"]), ("a😀b 𠀀𠀁", ["a", "b", "𠀀", "𠀁"]), ("中", ["中"]), ("“naïve”…", ["naïve"])):
        [part] = pieces(pa.array([text]))
        w = Words(*part, characters=True)
        assert [w.buffer[a:b].tobytes().decode() for a, b in zip(w.start, w.end)] == want


def test_short_rare_and_spaceless_languages_are_learned(spark):
    r = random.Random(7)
    make = {"xa": lambda: sentence(r, "xa", 40), "yb": lambda: sentence(r, "yb", 5), "zh": lambda: "".join(r.choices("水火山石田土日月木禾", k=12))}
    rows = [(lang, make[lang]()) for lang, n in (("xa", 6000), ("yb", 30), ("zh", 30)) for _ in range(n)]
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)], "doc_id long, lang string, text string")
    model = language.fit(docs, rows=300)
    new = spark.createDataFrame([(lang, make[lang]()) for lang in make for _ in range(20)], "lang string, text string")
    found = new.select("lang", language.identified(F.col("text"), model).alias("f")).collect()
    assert sum(x.lang == x.f.lang for x in found) >= 58


def test_toxicity_without_enough_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, None), (None, "g")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 0, 0), (9, 0, 1)], "doc_id long, rude int, toxic int")
    categories = {"rude": F.col("rude") == 1, "toxic": F.col("toxic") == 1}
    for some in (labels.limit(0), labels.filter("doc_id = 1"), labels.filter("doc_id < 3"), labels.filter("doc_id = 9")):
        for texts in (docs, docs.limit(0)):
            chain = toxicity.fit(texts, some, categories)
            found = docs.select(toxicity.scored(F.col("text"), chain).alias("p")).collect()
            assert all(r.p.toxic < 0.01 and r.p.rude < 0.01 for r in found)


def test_languages_that_only_have_long_texts_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_CHARS", 200)
    r = random.Random(3)
    docs = spark.createDataFrame([(i, sentence(r, lang, 200 if lang == "yb" else 20), lang) for i in range(60) for lang in SYLLABLES],
                                 "doc_id long, text string, lang string")
    found = docs.select("lang", language.identified(F.col("text"), language.fit(docs)).alias("f")).collect()
    assert all(x.f.lang == x.lang for x in found)
