"""Ranked lexical search: the documents that match each of many queries best, by term frequency and rarity.

Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. A term weighs more the fewer documents hold it.
Its impact on a document grows with its occurrences, ever more slowly, and falls with the document's length. Weights and
impacts are whole numbers, and so is a score: the sum of weight times impact over a query's terms.

Scores are computed as products of dense matrices: weights of the queries' terms times impacts of those terms on a tile
of documents. All numbers in a product are whole and its sums stay below 2^53, so floating point gives them exactly. Each task keeps
the best documents per query only, from tile to tile. Queries are taken in blocks of bounded size, so neither their number
nor the corpus matters to memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakeledger.llm.tables import stored
from lakeledger.llm.words import word_lists

BLOCK_TERMS = 1 << 20  # terms of the queries that are searched for in one pass over the documents; one query may have more
TILE_QUERIES = 256
TILE_TERMS = 2048
TILE_DOCS = 1024
SCALE = 1_000_000_000
LONGEST = 90  # percent of a document's length that counts; the rest is as for the average document
EXACT = 1 << 53
NO_ID = np.iinfo(np.int64).max  # stands for a missing doc_id, so that it comes last

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TERM_BYTES = bytes.maketrans(_SEPARATORS + _UPPER, b" " * len(_SEPARATORS) + _UPPER.lower())


def _counted(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Number of terms of each text, and which of the sorted vocabulary's terms occur how often."""
    total = np.zeros(len(texts), np.int64)
    pairs, lists, rows, size = [], [], [], 0

    def look_up() -> None:
        place = pc.index_in(pa.array([w for words in lists for w in words], pa.binary()), vocabulary)
        known = place.is_valid().to_numpy(zero_copy_only=False)
        row = np.repeat(rows, [len(words) for words in lists]).astype(np.int64)[known]
        pairs.append(np.unique(row * len(vocabulary) + place.drop_null().to_numpy(), return_counts=True))

    for row, value in enumerate(texts):
        text = value.as_buffer().to_pybytes().translate(TERM_BYTES) if value.is_valid else b""
        for words in word_lists(text):
            total[row] += len(words)
            lists.append(words)
            rows.append(row)
            size += len(words)
            if size >= 1 << 19:
                look_up()
                lists, rows, size = [], [], 0
    look_up()
    key, place = np.unique(np.concatenate([k for k, _ in pairs]), return_inverse=True)
    count = np.bincount(place, np.concatenate([n for _, n in pairs]), len(key)).astype(np.int64)
    offsets = np.searchsorted(key, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
    terms = pa.ListArray.from_arrays(offsets, pa.array(key % max(len(vocabulary), 1), pa.int32()))
    return pa.StructArray.from_arrays([pa.array(total), terms, pa.ListArray.from_arrays(offsets, pa.array(count))],
                                      ["length", "terms", "counts"])


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """Queries as (key, set of terms), in blocks of bounded size; those without terms are left out."""
    block, size = [], 0
    for value, words in queries.select(key, text).toLocalIterator():
        terms = {w for found in word_lists((words or "").encode().translate(TERM_BYTES)) for w in found}
        if block and size + len(terms) > BLOCK_TERMS:
            yield block
            block, size = [], 0
        if terms:
            block.append((value, terms))
            size += len(terms)
    if block:
        yield block


class QueryTile:
    """Some queries with the terms that they hold, and the best documents for each of them so far."""

    def __init__(self, own: list[np.ndarray], weights: np.ndarray, top: int):
        self.vocabulary = np.unique(np.concatenate(own))
        self.own = [np.searchsorted(self.vocabulary, terms) for terms in own]
        self.weights, self.top = weights[self.vocabulary], top
        most = max(1, int(self.weights.max())) * (SCALE // 1000)  # of a weight times an impact
        self.step = max(1, min(TILE_TERMS, (EXACT - 1) // most))
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(len(own), np.int64)  # what a document must reach to be among the best

    def scores(self, term: np.ndarray, column: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Scores of a tile of ``docs`` documents, one row per query; ``term`` counts within the vocabulary."""
        scores = np.zeros((len(self.own), docs), np.int64)
        for low in range(0, len(self.vocabulary), self.step):
            size = min(self.step, len(self.vocabulary) - low)
            wanted, tile = np.zeros((len(self.own), size)), np.zeros((size, docs))
            for row, own in enumerate(self.own):
                own = own[(own >= low) & (own < low + size)]
                wanted[row, own - low] = self.weights[own]
            inside = (term >= low) & (term < low + size)
            tile[term[inside] - low, column[inside]] = impact[inside]
            scores += (wanted @ tile).astype(np.int64)
        return scores

    def add(self, scores: np.ndarray, doc: np.ndarray) -> None:
        """Takes a tile's best documents in. All that tie with the last of them are compared by document."""
        bar = self.least
        if len(doc) > self.top:
            bar = np.maximum(bar, np.partition(scores, len(doc) - self.top, axis=1)[:, len(doc) - self.top])
        query, at = np.nonzero(scores >= bar[:, None])
        score = np.concatenate([self.score, scores[query, at]])
        query, doc = np.concatenate([self.query, query]), np.concatenate([self.doc, doc[at]])
        order = np.lexsort([doc, -score, query])
        query, score, doc = query[order], score[order], doc[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < self.top
        self.query, self.score, self.doc = query[best], score[best], doc[best]
        ends = np.cumsum(np.bincount(self.query, minlength=len(self.own)))
        full = np.diff(ends, prepend=0) == self.top
        self.least[full] = self.score[ends[full] - 1]


def ranked(docs: DataFrame, queries: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` documents of each query with a score above 0: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Equal scores are ranked by ascending ``doc_id``, an integer; documents without one come last. NULL texts have no terms. Queries
    without terms and those that no document matches have no rows. Rows that stand twice in ``docs`` or ``queries`` are ranked twice.
    """
    spark = docs.sparkSession
    shape = StructType().add("query", "long").add(query_id, queries.schema[query_id].dataType).add("doc_id", "long").add("score", "long")
    results = []
    for block in _blocks(queries, query_id, query_text):
        vocabulary = pa.array(sorted(set().union(*(terms for _, terms in block))), pa.binary())
        counted = F.arrow_udf(lambda texts, vocabulary=vocabulary: _counted(texts, vocabulary),
                              "struct<length: bigint, terms: array<int>, counts: array<bigint>>")
        vectors = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), counted(text).alias("v")).select("doc_id", "v.*")
                         .filter("length > 0"))
        corpus = vectors.agg(F.count("*").alias("docs"), F.sum("length").alias("total")).first()
        if not corpus.docs:
            continue
        holding = np.zeros(len(vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
            holding[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * corpus.docs + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        own = [np.sort(pc.index_in(pa.array(list(terms), pa.binary()), vocabulary).to_numpy()) for _, terms in block]
        results.append(stored(_scored(vectors, shape, [key for key, _ in block], weights, own, corpus, top)))
    if not results:
        return spark.createDataFrame([], shape.add("rank", "integer")).select(query_id, "rank", "doc_id", "score")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.select(query_id, "rank", "doc_id", "score")


def _scored(vectors: DataFrame, shape: StructType, keys: list, weights: np.ndarray, own: list[np.ndarray], corpus: Row, top: int) -> DataFrame:
    """Each query's best documents over all ``vectors``: every task's best first, then the best of these."""
    docs, total, names = corpus.docs, corpus.total, [f.name for f in shape]
    id_type = to_arrow_type(shape[1].dataType)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [QueryTile(own[low:low + TILE_QUERIES], weights, top) for low in range(0, len(own), TILE_QUERIES)]
        place = np.full(len(weights), -1)
        for batch in batches:
            for low in range(0, len(batch), TILE_DOCS):
                part = batch.slice(low, TILE_DOCS)
                doc = part.column("doc_id").fill_null(NO_ID).to_numpy()
                size = pc.list_value_length(part.column("terms")).to_numpy()
                term, count = (part.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                norm = 100 - LONGEST + (LONGEST * part.column("length").to_numpy() * docs) // total
                impact = (SCALE * count) // (1000 * count + 8 * np.repeat(norm, size))
                column = np.repeat(np.arange(len(doc)), size)
                for tile in tiles:
                    place[tile.vocabulary] = np.arange(len(tile.vocabulary))
                    tile.add(tile.scores(place[term], column, impact, len(doc)), doc)
                    place[tile.vocabulary] = -1
        for at, tile in enumerate(tiles):
            query = tile.query + at * TILE_QUERIES
            doc = pa.array(tile.doc, mask=tile.doc == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array([keys[q] for q in query], id_type), doc, pa.array(tile.score)], names)

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return vectors.mapInArrow(best, shape).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
