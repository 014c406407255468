"""Near duplicates by SimHash, found with a self-join of a binary trie.

Every text gets a 64-bit fingerprint of its word shingles. Distinct fingerprints form a
binary trie. The join walks pairs of trie nodes downwards together, adds up the bits in
which the two paths differ and drops a pair once it has spent more than its budget.

Two fingerprints at most ``d`` bits apart differ in at most ``d // 2`` bits in their upper or
in their lower half. So the trie is walked twice, once per half on top, with only ``d // 2``
errors allowed in that half: far fewer pairs survive and no link is lost.

The top levels of the walk are a Spark shuffle: each fingerprint goes to every pair of nodes
it belongs to at a depth that grows with the number of fingerprints, and tasks finish the
walk below those pairs. A task returns its links as one representative per linked fingerprint, so a
cluster of n similar fingerprints makes about n rows, not n².
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.tables import kept_rows
from lakeledger.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CHUNK_BYTES = 1 << 20
NODE_FINGERPRINTS = 1 << 15  # aimed at below one trie node when a task takes over the walk
FRONTIER = 1 << 19  # node pairs walked at once

# Row b is the bits of byte b, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def _word_chunks(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists from about ``CHUNK_BYTES`` of text each."""
    at = 0
    while len(data) - at > CHUNK_BYTES:
        end = at + CHUNK_BYTES
        while end < len(data) and data[end] not in b" \t\n\r\x0b\f":
            end += 1
        yield data[at:end].split()
        at = end
    yield data[at:].split()


def fingerprint(data: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is 1 if it is set in over half of the shingles' hashes."""
    counts, total, carried = np.zeros((8, 256), np.int64), 0, []
    for words in _word_chunks(data.lower()):
        words = carried + words
        if len(words) >= shingle:
            grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, grams, repeat(SEED))), np.uint8).reshape(-1, 8)
            total += len(hashes)
            for i in range(8):
                counts[i] += np.bincount(hashes[:, i], minlength=256)
        carried = words[-(shingle - 1):] if shingle > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int.from_bytes(np.packbits((counts @ _BITS) * 2 > total).tobytes(), "big")


def fingerprints(text: F.Column, shingle: int = SHINGLE_WORDS) -> F.Column:
    """Fingerprint of a text column as a signed 64-bit integer; NULL text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0 for t in texts)
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return of(text)


def _turned(x: np.ndarray) -> np.ndarray:
    """Swaps the upper and the lower half of each fingerprint."""
    return (x << np.uint64(32)) | (x >> np.uint64(32))


def close_pairs(a: np.ndarray, b: np.ndarray | None, spent: int, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walks two trie nodes (or one with itself, ``b`` None) and yields index pairs within the budget.

    ``a`` and ``b`` are the sorted distinct fingerprints below two nodes ``depth`` bits deep whose
    paths differ in ``spent`` bits. At most half the budget may be spent in the upper 32 bits.
    """
    x = a if b is None else np.concatenate([a, b])
    # A node is a range of x; ones[k][i] counts set bits k among the first i fingerprints.
    ones = {}
    first = (0, len(a), 0, len(a)) if b is None else (0, len(a), len(a), len(x))
    stack = [(depth, np.array([[*first, spent]], np.int64))]
    while stack:
        depth, nodes = stack.pop()
        if len(nodes) > FRONTIER:
            stack += [(depth, nodes[FRONTIER:]), (depth, nodes[:FRONTIER])]
            continue
        al, ar, bl, br, cost = nodes.T
        small = (ar - al) * (br - bl) <= 4
        if depth == 64:
            small[:] = True
        if small.any():
            al_, ar_, bl_, br_ = nodes[small, :4].T
            for i in range(int((ar_ - al_).max())):
                for j in range(int((br_ - bl_).max())):
                    there = (al_ + i < ar_) & (bl_ + j < br_) & (al_ + i < bl_ + j)
                    p, q = al_[there] + i, bl_[there] + j
                    differing = x[p] ^ x[q]
                    near = np.bitwise_count(differing) <= budget
                    near &= np.bitwise_count(differing >> np.uint64(32)) <= budget // 2
                    if near.any():
                        yield p[near], q[near]
            al, ar, bl, br, cost = nodes[~small].T
        if not len(al):
            continue
        if depth not in ones:
            bit = (x >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
        count = ones[depth]
        am, bm = ar - (count[ar] - count[al]), br - (count[br] - count[bl])
        allowed = budget // 2 if depth < 32 else budget
        below = []
        for p0, p1, q0, q1, more in ((al, am, bl, bm, 0), (am, ar, bm, br, 0), (al, am, bm, br, 1), (am, ar, bl, bm, 1)):
            keep = (p1 > p0) & (q1 > q0) & (cost + more <= allowed)
            if more and p0 is am:
                keep &= al != bl  # a node paired with itself has each mixed pair once
            below.append(np.stack([p0, p1, q0, q1, cost + more], axis=1)[keep])
        below = np.concatenate(below)
        if len(below):
            stack.append((depth + 1, below))


def _representatives(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest linked index for each of n items, over batches of links."""
    label = np.arange(n)
    for p, q in pairs:
        while True:
            low = np.minimum(label[p], label[q])
            before = label.copy()
            np.minimum.at(label, label[p], low)
            np.minimum.at(label, label[q], low)
            while (label[label] != label).any():
                label = label[label]
            if (label == before).all():
                break
    return label


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) at most ``max_bits`` bits apart.

    Returns ``(fp, key)``: fingerprints that share a key are connected through links.
    """
    count = distinct.count()
    depth = min(30, max(0, math.ceil(math.log2(max(count, 1) / NODE_FINGERPRINTS))))
    flips = [sum(1 << i for i in c) for k in range(max_bits // 2 + 1) for c in combinations(range(depth), k)]
    turned = F.shiftleft("fp", 32).bitwiseOR(F.shiftrightunsigned("fp", 32))
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("fp").alias("x")),
                              F.struct(F.lit(1).alias("side"), turned.alias("x"))))
    nodes = distinct.select(sides.alias("s")).select("s.side", "s.x")
    node = F.shiftrightunsigned("x", 64 - depth) if depth else F.lit(0).cast("long")
    placed = nodes.withColumn("node", node).withColumn("flip", F.explode(F.array(*map(F.lit, flips))))
    placed = placed.withColumn("pair", F.least("node", F.col("node").bitwiseXOR(F.col("flip"))))

    def walk(key: tuple, table: pa.Table) -> pa.Table:
        side, pair, flip = (k.as_py() for k in key)
        x = np.sort(table["x"].to_numpy().view(np.uint64))
        if flip:
            upper = x >> np.uint64(64 - depth) != np.uint64(pair)
            a, b = x[~upper], x[upper]
            x = np.concatenate([a, b])
            pairs = close_pairs(a, b, flip.bit_count(), depth, max_bits) if len(a) and len(b) else iter(())
        else:
            pairs = close_pairs(x, None, 0, depth, max_bits)
        label = _representatives(len(x), pairs)
        linked = np.bincount(label, minlength=len(x))[label] > 1
        own, to = x[linked], x[label[linked]]
        if side:
            own, to = _turned(own), _turned(to)
        return pa.table({"fp": own.view(np.int64), "key": to.view(np.int64)})

    return placed.groupBy("side", "pair", "flip").applyInArrow(walk, "fp long, key long")


def _groups(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id`` and fingerprint ``fp``, and for each ``fp`` the ``first`` row of its group.

    The first row has the smallest doc_id, then the smallest fingerprint; a missing doc_id comes last.
    """
    marked = docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fp")).checkpoint()
    ids = marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    links = linked_fingerprints(ids.select("fp"), max_bits).checkpoint()
    groups = connected_components(links, "fp", "key")
    named = ids.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = named.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "fp")).alias("first"))
    return marked, named.join(first, "component").select("fp", "first").checkpoint()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups texts whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id of the group. NULL and blank texts have fingerprint
    zero and are linked like any other. Rows with a NULL doc_id take part in the links, but
    never name a group unless it has no other id. An empty table gives an empty result.
    """
    marked, groups = _groups(docs, doc_id, text, shingle, max_bits)
    return marked.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest doc_id.

    Returns the rows and columns of ``docs``. A group without any doc_id keeps one row, too. Rows with the same
    doc_id are told apart by their fingerprints.
    """
    marked, groups = _groups(docs, doc_id, text, SHINGLE_WORDS, MAX_BITS)
    pairs = marked.groupBy("doc_id", "fp").agg(F.count("*").alias("repeats"))
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("fp") == F.col("first.fp"))
    found = pairs.join(groups, "fp").select("doc_id", F.col("fp").alias("mark"), "repeats", kept.alias("kept")).checkpoint()
    return kept_rows(docs, doc_id, fingerprints(F.col(text)), found)
