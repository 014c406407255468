"""Toxicity of texts by a chain of linear classifiers.

Categories are predicted one after another. Each model is a logistic regression on the words and word
beginnings found in a text and on the probabilities of all earlier categories. While training, those
probabilities come from models that did not see the row (out of fold), so later models learn how far to trust them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.sampling import bounded_sample, excerpt
from lakeledger.llm.tokens import Words, pieces

TRAINING_ROWS = 8000
TRAINING_CHARS = 20_000  # of longer texts an excerpt is trained on
PREFIX_BYTES = (4, 6, 8)
VOCABULARY = 128  # features per category, those that tell most
FOLDS = 3
PENALTY = 1e-3
THRESHOLD = 0.25  # toxic texts are rare and the penalty shrinks weights, so probabilities lean low
FEATURE_BITS = 22
NEVER = -30.0  # constant of a category that can't be learned


def _buckets(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers, and the texts they are in, of whole words and of the beginnings of longer words."""
    shift = np.uint64(64 - FEATURE_BITS)
    start, size = words.start, words.end - words.start
    found = [(words.hashes() >> shift, words.row)]
    for at, n in enumerate(PREFIX_BYTES):
        long = size > n
        found.append((words.hashes(start[long], start[long] + n) * np.uint64(2 * at + 3) >> shift, words.row[long]))
    return [(features.astype(np.int64), rows) for features, rows in found]


def _chosen(total: np.ndarray, inside: np.ndarray, texts: int, positive: float) -> np.ndarray:
    """The features whose presence differs most between a category's texts and the others (chi-square).

    ``total`` and ``inside`` count the texts with each feature, overall and within the category.
    """
    seen = np.flatnonzero(total >= 5)
    a, b = inside[seen], total[seen] - inside[seen]
    c, d = positive - a, texts - positive - b
    score = texts * (a * d - b * c) ** 2 / np.maximum((a + b) * (c + d) * (a + c) * (b + d), 1)
    best = np.argsort(-score, kind="stable")[:VOCABULARY]
    return seen[best[score[best] > 10]]


def _fitted(x: np.ndarray, y: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, by Newton's method; the last one is the constant.

    Where all or none of the texts belong to the category, nothing can be learned about it: the probability is then next to 0.
    """
    if y.sum() in (0, len(y)):
        return np.append(np.zeros(x.shape[1]), NEVER)
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), PENALTY * len(x))
    ridge[-1] = 1e-6 * len(x)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class Chain:
    """Models in the order of ``categories``; ``features`` is the sorted vocabulary."""

    categories: list[str]
    features: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature) pairs."""
        place = np.full(1 << FEATURE_BITS, -1, np.int32)
        place[self.features] = np.arange(len(self.features))
        count = max(len(self.features), 1)
        pairs = [np.zeros(0, np.int64)]
        for part in pieces(texts):
            for features, rows in _buckets(Words(*part)):
                at = place[features]
                pairs.append(np.unique(rows[at >= 0] * count + at[at >= 0]))
        pairs = np.unique(np.concatenate(pairs))
        return pairs // count, pairs % count

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Probability of each category for each text."""
        rows, at = self.present(texts)
        out = np.zeros((len(texts), len(self.categories)))
        for k, w in enumerate(self.weights):
            z = np.bincount(rows, w[at], len(texts)) + out[:, :k] @ w[len(self.features):-1] + w[-1]
            out[:, k] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return out


def fit_texts(texts: list[str], labels: np.ndarray, categories: list[str]) -> Chain:
    """Fits a chain to texts and their 0/1 labels, one column per category."""
    column = pa.array(texts, pa.string())
    counts = np.zeros((1 + len(categories), 1 << FEATURE_BITS), np.float32)
    for part in pieces(column):
        for features, rows in _buckets(Words(*part)):
            pairs = np.unique(rows << FEATURE_BITS | features)
            features, rows = pairs & ((1 << FEATURE_BITS) - 1), pairs >> FEATURE_BITS
            np.add.at(counts[0], features, 1)
            for k in range(len(categories)):
                np.add.at(counts[k + 1], features, labels[rows, k])
    chosen = [_chosen(counts[0], counts[k + 1], len(texts), labels[:, k].sum()) for k in range(len(categories))]
    chain = Chain(categories, np.unique(np.concatenate([np.zeros(0, np.int64), *chosen])))
    at, feature = chain.present(column)
    x = np.zeros((len(texts), len(chain.features)))
    x[at, feature] = 1
    fold = np.arange(len(texts)) % FOLDS
    for k in range(len(categories)):
        y = labels[:, k]
        chain.weights.append(_fitted(x, y))
        if k + 1 < len(categories):
            unseen = np.zeros(len(texts))
            for f in range(FOLDS):
                unseen[fold == f] = _probability(x[fold == f], _fitted(x[fold != f], y[fold != f]))
            x = np.concatenate([x, unseen[:, None]], axis=1)
    return chain


def fit(docs: DataFrame, labels: DataFrame, categories: dict[str, F.Column], key: str = "doc_id", text: str = "text",
        rows: int = TRAINING_ROWS) -> Chain:
    """Fits a chain to about ``rows`` labelled texts, chosen by a hash of ``key``.

    ``categories`` maps each category, in the order of the chain, to a condition on ``labels``. Rows for which a condition
    is NULL are not trained on; of texts over ``TRAINING_CHARS`` an excerpt from anywhere is. Categories that all or none of
    the labelled texts belong to are never predicted, so without labelled texts no text is toxic.
    """
    known = labels.select(key, *(c.cast("double").alias(name) for name, c in categories.items())).dropna()
    sample = bounded_sample(known, key, rows)
    usable = docs.filter(F.col(text).isNotNull()).select(key, excerpt(text, key, TRAINING_CHARS).alias(text))
    found = usable.join(F.broadcast(sample), key).orderBy(F.xxhash64(key), *categories).collect()
    y = np.array([[r[c] for c in categories] for r in found], float).reshape(-1, len(categories))
    return fit_texts([r[text] for r in found], y, list(categories))


def scored(text: F.Column, chain: Chain) -> F.Column:
    """Probability of each category for a text column: a struct of doubles. NULL text counts as empty."""

    @F.arrow_udf("struct<" + ", ".join(f"{c}: double" for c in chain.categories) + ">")
    def of(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(list(map(pa.array, chain.probabilities(texts).T)), chain.categories)

    return of(text)
