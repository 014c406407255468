"""Benchmark passages in training texts, by spaced seeds.

A mask looks at some of a few successive words and ignores the others, so its hash survives
substitutions at the ignored places. The masks' hashes of all benchmark items are looked up at every word of every
text. Around each hit, text and item are laid over each other and the equal words counted: an item
counts as found if enough words of it, or of a short stretch of it, stand at their places.

Benchmark items are read in blocks of bounded size, each of which goes to all tasks by itself; the texts are never shuffled. So
neither the size of the benchmark nor the number of copies of a passage matters to memory.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.tables import stored
from lakeledger.llm.tokens import Words, mixed, pieces

MASKS = ("11111", "1101011", "11001011", "101010101")
SIMILARITY = 0.8
WINDOW = 50  # words of a long item of which so many successive ones must be found
STRETCH = 13  # successive words of any item that tell a leak by themselves
SHIFTS = (-2, -1, 1, 2)  # words inserted into or missing from the middle of an item
MIN_WORDS = 8  # shorter items are found as exact copies only
ALONE_WORDS = 2  # items of so few words stand in most texts, so they are found only where they are the whole text
BLOCK_CHARS = 16 << 20  # benchmark text looked up in one pass over the texts
FILTER_BITS = 22
HIT = "struct<item: int, words: int, similarity: double>"


def mask_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask's ones, for every place where the whole mask fits."""
    n = len(words) - len(mask) + 1
    total = np.zeros(max(n, 0), np.uint64)
    for at, used in enumerate(mask):
        if used == "1" and n > 0:
            total = total * np.uint64(0x100000001B3) + words[at:at + n]
    return mixed(total)


class Index:
    """Spaced-seed hashes of a block of benchmark items."""

    def __init__(self, texts: list[str]):
        self.items: list[np.ndarray] = []
        for text in texts:
            parts = [Words(*p, characters=True).hashes() for p in pieces(pa.array([text]), limit=1 << 30)]
            self.items.append(np.concatenate(parts))
        self.seeds = []
        # All words of a short item; and four in a row, which a word inserted into the middle of an item leaves.
        short = [("1" * n, range(n, n + 1)) for n in range(1, MIN_WORDS)] + [("1111", range(MIN_WORDS, MIN_WORDS + 1))]
        for mask, size in [(mask, range(max(MIN_WORDS, len(mask)), 1 << 62)) for mask in MASKS] + short:
            found = [(mask_hashes(w, mask), i) for i, w in enumerate(self.items) if len(w) in size]
            if not found:
                continue
            hashes = np.concatenate([h for h, _ in found])
            item = np.repeat([i for _, i in found], [len(h) for h, _ in found]).astype(np.int64)
            at = np.concatenate([np.arange(len(h)) for h, _ in found])
            order = np.argsort(hashes, kind="stable")
            there = np.zeros(1 << FILTER_BITS, bool)
            there[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, hashes[order], item[order], at[order], there))

    def candidates(self, words: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Distinct (item, offset of the item's first word in ``words``) pairs with a common seed."""
        found = [np.zeros((0, 2), np.int64)]
        for mask, hashes, item, at, there in self.seeds:
            h = mask_hashes(words, mask)
            places = np.flatnonzero(there[h >> np.uint64(64 - FILTER_BITS)])
            if len(mask) <= ALONE_WORDS:
                own = row[places]
                places = places[np.searchsorted(row, own, "right") - np.searchsorted(row, own, "left") == len(mask)]
            low = np.searchsorted(hashes, h[places], "left")
            count = np.searchsorted(hashes, h[places], "right") - low
            hits = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append(np.stack([item[hits], np.repeat(places, count) - at[hits]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, words: np.ndarray, row: np.ndarray, threshold: float):
        """Yields (row, item, equal words, similarity) for every item found in a text."""
        for item, start in self.candidates(words, row).tolist():
            wanted = self.items[item]

            def laid(start: int, own: int | None = None) -> np.ndarray:
                """Which of the item's words stand at their places, in one text or in any."""
                equal = np.zeros(len(wanted), bool)
                low, high = max(0, -start), max(0, min(len(wanted), len(words) - start))
                if low < high:
                    equal[low:high] = words[start + low:start + high] == wanted[low:high]
                    if own is not None:
                        equal[low:high] &= row[start + low:start + high] == own
                return equal

            for own in np.unique(row[start + np.flatnonzero(laid(start))]).tolist():
                equal = laid(start, own)
                if len(wanted) < MIN_WORDS:
                    if equal.all():
                        yield own, item, len(wanted), 1.0
                    continue
                similarity = agreement(equal, threshold)
                for shift in SHIFTS if similarity is None else ():
                    other = laid(start + shift, own)
                    for joined in (spliced(equal, other), spliced(other, equal)):
                        if similarity is None and (similarity := agreement(joined, threshold)) is not None:
                            equal = joined
                if similarity is not None:
                    yield own, item, int(equal.sum()), similarity


def agreement(equal: np.ndarray, threshold: float) -> float | None:
    """Share of equal words over an item or its best ``WINDOW`` words; None if neither that nor any stretch suffices."""
    sums = np.concatenate([[0], np.cumsum(equal)])
    best = [(int((sums[size:] - sums[:-size]).max()), size) for size in (min(len(equal), WINDOW), min(len(equal), STRETCH))]
    return best[0][0] / best[0][1] if any(n >= threshold * size for n, size in best) else None


def spliced(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The start of one array and the end of another, cut where most words are equal."""
    at = int(np.argmax(np.concatenate([[0], np.cumsum(first.astype(int) - second)])))
    return np.concatenate([first[:at], second[at:]])


def overlaps(text: F.Column, index: Index, threshold: float = SIMILARITY) -> F.Column:
    """The benchmark items of an index found in a text column: an array of (item, words, similarity)."""
    # Parts of a very long text share enough words for a whole window of an item.
    overlap = max([1024, *(16 * min(len(w), 2 * WINDOW) for w in index.items)])

    @F.arrow_udf(f"array<{HIT}>")
    def of(texts: pa.Array) -> pa.Array:
        found: list[dict] = [{} for _ in range(len(texts))]
        for part in pieces(texts, overlap=overlap):
            words = Words(*part, characters=True)
            for row, item, count, similarity in index.overlaps(words.hashes(), words.row, threshold):
                found[row][item] = max(found[row].get(item, (0, 0)), (similarity, count))
        kind = pa.struct([("item", pa.int32()), ("words", pa.int32()), ("similarity", pa.float64())])
        return pa.array([[{"item": i, "words": n, "similarity": s} for i, (s, n) in sorted(x.items())] for x in found], pa.list_(kind))

    return of(text)


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int):
    """Yields the benchmark in blocks of about ``block_chars``: ids and texts."""
    items = benchmark.select(F.col(item_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield [r.id for r in rows], Index([r.text for r in rows])


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", threshold: float = SIMILARITY, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every benchmark item found in every text: ``doc_id``, ``item_id``, ``equal_words``, ``similarity``.

    ``similarity`` is the share of equal words over the item, or over its best ``WINDOW`` successive words
    if it is longer. An item is found if that share reaches ``threshold``, or if the share over any ``STRETCH``
    successive words does, so ``similarity`` is small where a text has only a part of an item. Case and punctuation don't count. Items under ``MIN_WORDS`` words are found
    as exact copies; those of up to ``ALONE_WORDS`` words only where they are the whole text. In scripts without spaces each
    character counts as a word. Nothing is found in NULL and empty texts. Repeated rows are reported each.
    """
    spark, result = docs.sparkSession, None
    for ids, index in benchmark_blocks(benchmark, item_id, item_text, block_chars):
        hits = docs.select(F.col(doc_id).alias("doc_id"), F.explode(overlaps(F.col(text), index, threshold)).alias("hit"))
        kind = benchmark.schema[item_id].dataType.simpleString()
        names = F.broadcast(spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind}"))
        found = hits.join(names, F.col("hit.item") == F.col("item")).select(
            "doc_id", "item_id", F.col("hit.words").alias("equal_words"), F.col("hit.similarity").alias("similarity"))
        found = stored(found)  # so that no index outlives its block
        result = found if result is None else result.unionByName(found)
    return result


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      threshold: float = SIMILARITY, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    for block, (_, index) in enumerate(benchmark_blocks(benchmark, item_id, item_text, block_chars)):
        docs = (stored(docs) if block else docs).filter(F.size(overlaps(F.col(text), index, threshold)) == 0)
    return docs
