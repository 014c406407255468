"""Language of texts, word by word, with a linear-chain conditional random field.

Words are scored by affixes, letter trigrams and a lexicon of frequent words; learned transitions tie
neighbouring words together, so a short run in another language is told from a stray foreign-looking word.
The forward-backward algorithm gives each word's probabilities, and a text gets the language with the largest share of
its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.sampling import excerpt
from lakeledger.llm.tokens import LETTER, Words, pieces

TRAINING_ROWS = 2000
TRAINING_CHARS = 20_000  # of longer texts an excerpt is trained on
FEATURE_BITS = 18
CHAIN = 64  # words per chain
RUN = 16  # successive words of one language in training chains, fewer where a text ends
LEAST_ROWS = 20  # of each language in the sample, if there are so many
LEXICON_COUNT = 5  # occurrences in the sample that put a word into the lexicon
EPOCHS = 4
UNDETERMINED = "und"


def _features(words: Words, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigram rows of the weight table with the first of each word; then the affix and lexicon rows."""
    shift = np.uint64(64 - FEATURE_BITS)
    size = words.end - words.start
    count = np.maximum(size - 2, 1)  # words under three bytes count as one trigram
    first = np.cumsum(count) - count
    start = np.repeat(words.start - first, count) + np.arange(count.sum())
    trigrams = (words.hashes(start, np.minimum(start + 3, np.repeat(words.end, count))) >> shift).astype(np.int32)
    own = words.hashes()
    at = np.searchsorted(lexicon, own)
    known = lexicon[np.minimum(at, len(lexicon) - 1)] == own if len(lexicon) else np.zeros(len(own), bool)
    whole = np.where(known, (own * np.uint64(5)) >> shift, np.uint64(0))
    affixes = [words.hashes(end=np.minimum(words.start + n, words.end)) * np.uint64(3) >> shift for n in (1, 2, 3)]
    affixes += [words.hashes(start=np.maximum(words.end - n, words.start)) * np.uint64(7) >> shift for n in (1, 2, 3)]
    return trigrams, first, np.stack([*affixes, whole]).astype(np.int32)


def _scores(weights: np.ndarray, trigrams: np.ndarray, first: np.ndarray, others: np.ndarray) -> np.ndarray:
    total = np.add.reduceat(weights[trigrams], first, axis=0) if len(first) else np.zeros((0, weights.shape[1]), np.float32)
    for rows in others:
        total += weights[rows]
    return total


def forward_backward(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's label, and how often each label is expected to follow each other.

    ``scores`` is chains × words × labels; ``valid`` marks words, which come before any padding.
    """
    chains, length, labels = scores.shape
    factor = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(factor), np.ones_like(factor)
    forward[:, 0] = factor[:, 0] / factor[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        forward[:, t] = (forward[:, t - 1] @ step) * factor[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        b = (factor[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(valid[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    single = forward * backward
    single /= single.sum(axis=2, keepdims=True)
    both = np.einsum("cti,ctj->ctij", forward[:, :-1], factor[:, 1:] * backward[:, 1:]) * step
    both /= both.sum(axis=(2, 3), keepdims=True)
    return single, (both * valid[:, 1:, None, None]).sum(axis=(0, 1))


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray  # feature × language
    transitions: np.ndarray

    def votes(self, words: Words) -> np.ndarray:
        """Each word's language probabilities, with chains that end with a text."""
        if not len(words):
            return np.zeros((0, len(self.languages)))
        scores = _scores(self.weights, *_features(words, self.lexicon))
        new = np.flatnonzero(np.diff(words.row, prepend=-1))
        count = np.diff(new, append=len(words))
        chains = -(-count // CHAIN)
        place = np.repeat((np.cumsum(chains) - chains) * CHAIN - new, count) + np.arange(len(words))
        padded = np.zeros((chains.sum() * CHAIN, scores.shape[1]), np.float32)
        valid = np.zeros(len(padded), bool)
        padded[place], valid[place] = scores, True
        single = marginals(padded.reshape(-1, CHAIN, scores.shape[1]), valid.reshape(-1, CHAIN), self.transitions)
        return single.reshape(len(padded), -1)[place]


def marginals(scores: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The label probabilities of :func:`forward_backward` alone, with time as the first axis for speed."""
    factor = np.ascontiguousarray(np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2))
    step, there = np.exp(transitions).astype(np.float32), valid.T[:, :, None]
    forward = np.empty_like(factor)
    forward[0] = factor[0]
    for t in range(1, len(factor)):
        f = (forward[t - 1] @ step) * factor[t]
        forward[t] = f / f.sum(axis=1, keepdims=True)
    b = np.ones_like(factor[0])
    for t in range(len(factor) - 2, -1, -1):
        b = (factor[t + 1] * b) @ step.T
        b = np.where(there[t + 1], b / b.sum(axis=1, keepdims=True), np.float32(1))
        forward[t] *= b
    return (forward / forward.sum(axis=2, keepdims=True)).transpose(1, 0, 2)


def chained(start: np.ndarray, size: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joins runs of words to chains in the picked order: the words of each chain, and which are not padding."""
    start, size, each = start[picked], size[picked], CHAIN // RUN
    chain = np.repeat(np.arange(len(start)) // each, size)
    word = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
    place = np.arange(len(chain)) - np.searchsorted(chain, chain)
    order = np.zeros((-(-len(start) // each), CHAIN), np.int64)
    valid = np.zeros(order.shape, bool)
    order[chain, place], valid[chain, place] = word, True
    return order, valid


def fit_words(texts: list[str], languages: list[str], epochs: int = EPOCHS, seed: int = 0) -> Model:
    """Fits the model to texts in one language each.

    Training chains join runs of words from different texts, so transitions between languages are
    learned although no single text need have any.
    """
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    parts = [Words(*p, characters=True) for p in pieces(pa.array(texts, pa.string()))]
    parts = [w for w in parts if len(w)]
    lexicon, counts = np.unique(np.concatenate([w.hashes() for w in parts] or [np.zeros(0, np.uint64)]), return_counts=True)
    lexicon = lexicon[counts >= LEXICON_COUNT]
    weights = np.zeros((1 << FEATURE_BITS, len(names)), np.float32)
    transitions = np.zeros((len(names), len(names)), np.float32)
    model = Model(names, lexicon, weights, transitions)
    squares, t_squares = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    random = np.random.default_rng(seed)
    prepared = []
    for w in parts:
        new = np.flatnonzero(np.diff(w.row, prepend=-1))
        at = np.arange(len(w)) - np.repeat(new, np.diff(new, append=len(w)))
        runs = np.flatnonzero(at % RUN == 0)
        prepared.append((w, runs, *_features(w, lexicon)))
    for epoch in range(epochs):
        for w, runs, trigrams, first, others in prepared:
            order, valid = chained(runs, np.diff(runs, append=len(w)), random.permutation(len(runs)))
            scores = _scores(weights, trigrams, first, others)
            truth = label[w.row]
            single, pairs = forward_backward(scores[order], valid, transitions)
            wanted = np.eye(len(names), dtype=np.float32)[truth]
            slope = np.zeros_like(scores)
            slope[order[valid]] = single[valid] - wanted[order[valid]]
            gradient = np.zeros_like(weights)
            spread = np.repeat(slope, np.diff(first, append=len(trigrams)), axis=0)
            for k in range(len(names)):
                gradient[:, k] = np.bincount(trigrams, spread[:, k], len(weights))
                for rows in others:
                    gradient[:, k] += np.bincount(rows, slope[:, k], len(weights))
            seen = np.zeros_like(transitions)
            np.add.at(seen, (truth[order[:, :-1][valid[:, 1:]]], truth[order[:, 1:][valid[:, 1:]]]), 1)
            for value, sums, g in ((weights, squares, gradient / len(order)), (transitions, t_squares, (pairs - seen) / len(order))):
                sums += g * g
                value -= 0.2 * g / np.sqrt(sums)
    return model


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", rows: int = TRAINING_ROWS) -> Model:
    """Fits the model to about ``rows`` rows with text and language, as many of each language, chosen by a hash of ``key``.

    Of texts over ``TRAINING_CHARS`` an excerpt from anywhere is trained on.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(language).count().collect()}
    if not counts:
        return fit_words([], [])
    each = max(LEAST_ROWS, rows // len(counts))
    limits = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, int((1 << 30) * min(1, each / n)))))
    drawn = F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) < limits[F.col(language)]
    sample = usable.filter(drawn).select(excerpt(text, key, TRAINING_CHARS), language).limit(2 * each * len(counts)).collect()
    return fit_words([r[0] for r in sample], [r[1] for r in sample])


def identified(text: F.Column, model: Model) -> F.Column:
    """Language of a text column and the share of its words in it: a struct of ``lang`` and ``score``.

    Texts that are NULL or have no letter are ``und`` with score 0, as are all texts if the model knows no language.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(texts: pa.Array) -> pa.Array:
        total = np.zeros((len(texts), max(1, len(model.languages))))
        for part in pieces(texts) if model.languages else ():
            words = Words(*part, characters=True)
            letters = np.concatenate([[0], np.cumsum(LETTER[words.buffer])])
            wordy = letters[words.end] > letters[words.start]
            votes = model.votes(words)
            for k in range(votes.shape[1]):
                total[:, k] += np.bincount(words.row[wordy], votes[wordy, k], len(texts))
        sums = total.sum(axis=1)
        best = total.argmax(axis=1)
        score = np.minimum(total[np.arange(len(total)), best] / np.maximum(sums, 1e-9), 1)
        names = [model.languages[k] if s > 0 else UNDETERMINED for k, s in zip(best, sums)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(sums > 0, score, 0))], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    # Non-ASCII signs pass for letters in the words, so texts without any letter are told apart here.
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), of(text)).otherwise(nothing)
