"""Periodic runs: stretches of a text in which the same words come again and again, such as looping output or pasted boilerplate.

A run with period q is a longest stretch in which words q apart are equal. Runs are found with a dictionary of basic factors:
every stretch of 1, 2, 4, 8, ... words gets a number, equal stretches the same one, each from the numbers of its halves. A run
with a period of at least one and less than two such lengths repeats a stretch within twice its length. The places of a stretch
form arithmetic progressions; the distances between neighbouring ones propose the periods. Each proposal is extended
as far as the words agree, and of the periods found for the same stretch the smallest counts.

Work is n log n for a text of n words, whatever it repeats, and memory is in proportion to the longest text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.words import word_lists

LEAST_WORDS = 12  # shorter stretches are no runs
BATCH_BYTES = 1 << 22  # texts are searched together up to about so many bytes
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _members(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, one after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def _proposals(at: np.ndarray, name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, from ``size`` to less than twice that, at which equal stretches of ``size`` words stand.

    ``at`` has the places sorted by ``name`` and place. Places at most half a size apart belong to one progression, whose
    distance is a shorter stretch's concern. Between two progressions of a stretch all distances are those from the places
    of the one to the first of the other, and from the last of the one to the places of the other. Progressions
    are more than half a size apart, so those up to three further on are near enough.
    """
    head = np.ones(len(at), bool)
    head[1:] = (name[1:] != name[:-1]) | (at[1:] - at[:-1] > size // 2)
    first = np.flatnonzero(head)
    count = np.diff(first, append=len(at))
    last = first + count - 1
    places, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for hop in (1, 2, 3):
        near = np.flatnonzero((name[first[:-hop]] == name[first[hop:]]) & (at[first[hop:]] - at[last[:-hop]] < 2 * size))
        then = near + hop
        of_one = at[_members(first[near], count[near])]
        of_other = at[_members(first[then], count[then])]
        places += [of_one, np.repeat(at[last[near]], count[then])]
        distances += [np.repeat(at[first[then]], count[near]) - of_one, of_other - places[-1]]
    place, distance = np.concatenate(places), np.concatenate(distances)
    fits = (distance >= size) & (distance < 2 * size)
    return place[fits], distance[fits]


def _agreement(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, forwards or backwards. ``words`` has a guard at either end."""
    far = np.zeros(len(a), np.int64)
    going, width = np.arange(len(a)), 8
    while len(going):
        steps = step * (far[going][:, None] + np.arange(width))
        x, y = (np.clip(p[going][:, None] + steps + 1, 0, len(words) - 1) for p in (a, b))
        equal = words[x] == words[y]
        whole = equal.all(axis=1)
        far[going] += np.where(whole, width, equal.argmin(axis=1))
        going = going[whole]
        width = max(8, min(2 * width, (1 << 20) // max(len(going), 1)))
    return far


def runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """The runs of a sequence of numbers that stand for words, as rows of start, length and smallest period.

    A run has ``least`` words or more and holds its period twice at least. Rows are sorted by start and period.
    """
    guarded = np.concatenate([[-1], words, [-2]])
    at, key, size = np.arange(len(words)), np.asarray(words, np.int64), 1
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        again = ~(new[:-1] & new[1:])  # a stretch that stands once only can't be part of a longer one that is repeated
        at, name = at[again], np.cumsum(new[:-1])[again]
        place, period = _proposals(at, name, size)
        order = np.lexsort([place, period])
        place, period = place[order], period[order]
        head = np.ones(len(place) + 1, bool)
        head[1:-1] = (np.diff(period) != 0) | (np.diff(place) > size)
        start, end, period = place[head[:-1]], place[head[1:]] + size, period[head[:-1]]
        start = start - _agreement(guarded, start - 1, start + period - 1, -1)
        length = end + _agreement(guarded, end, end + period, 1) + period - start
        long = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[long])
        names = np.zeros(len(words) + size, np.int64)
        names[at] = name
        at = np.flatnonzero(names)
        at = at[names[at + size] > 0] if len(at) else at
        key = names[at] * (len(words) + 1) + names[at + size]
        size *= 2
    rows = np.concatenate(found)
    rows = rows[np.lexsort([rows[:, 2], rows[:, 1], rows[:, 0]])]
    smallest = np.ones(len(rows), bool)
    smallest[1:] = (np.diff(rows[:, :2], axis=0) != 0).any(axis=1)
    rows = rows[smallest]
    return rows[np.lexsort([rows[:, 2], rows[:, 0]])]


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, different ones for each text, and how many words each text has."""
    lists, sizes = [pa.array([], pa.binary())], []
    for text in texts:
        own = [pa.array(words, pa.binary()) for words in word_lists(text)]
        lists += own
        sizes.append(sum(map(len, own)))
    coded = pa.chunked_array(lists).combine_chunks().dictionary_encode()
    return (coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            + np.repeat(np.arange(len(texts)), sizes) * (len(coded.dictionary) + 1)), np.array(sizes, np.int64)


def _collapsed(text: bytes, kept: np.ndarray) -> bytes:
    parts, at = [], 0
    for words in word_lists(text):
        if some := b" ".join(compress(words, kept[at:at + len(words)].tolist())):
            parts.append(some)
        at += len(words)
    return b" ".join(parts)


def _searched(texts: list[bytes]) -> pa.StructArray:
    words, sizes = _numbered(texts)
    ends = np.cumsum(sizes)
    found = runs(words)
    text = np.searchsorted(ends, found[:, 0], side="right")
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(change) == 0
    found[:, 0] -= (ends - sizes)[text]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in found.T], fields=list(RUN)))
    collapsed = [_collapsed(t, kept[end - size:end]) for t, end, size in zip(texts, ends, sizes)]
    return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the periodic runs of each text as column ``runs`` and the text without their repeats as ``collapsed``.

    Words are what stands between spaces, tabs and line breaks. ``runs`` lists word number of the start, length and period
    in words, by start and period. ``collapsed`` keeps a run's first period and the words outside runs, joined by
    single spaces. NULL counts as an empty text, which has no runs. All rows stay; columns named like the new ones are replaced.
    """

    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        parts, batch, size = [], [], 0
        for value in texts:
            batch.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
            size += len(batch[-1])
            if size >= BATCH_BYTES:
                parts.append(_searched(batch))
                batch, size = [], 0
        return pa.concat_arrays([*parts, _searched(batch)])

    kept = [F.col(c) for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, found(text).alias("_found")).select(*kept, "_found.runs", "_found.collapsed")
