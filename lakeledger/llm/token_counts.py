"""Token counts under a byte-pair vocabulary of the sentencepiece library.

No token of such a vocabulary has a space behind another character, so nothing is ever merged across the beginning of
a word's spaces: a text's tokens are those of its pre-tokens, each of them some spaces and the word behind them. Which pre-tokens
the library turns into a single token is found out once, by encoding every string of the vocabulary. In texts, these count as one
without being encoded; only the rest is merged by the library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE_MARK = "▁"  # stands for a space in the vocabulary
BLOCK_CHARS = 1 << 20
PRE_TOKEN = re.compile(" +[^ ]*")
WORD_END = re.compile("(?<! ) ")
CACHED_CHARS = 64  # longer pre-tokens rarely come again


@cache
def whole_tokens(model: bytes) -> frozenset[str]:
    """The pre-tokens that the library encodes as one token.

    Raises ValueError for a model whose pre-tokens can't be encoded apart: one that isn't made by byte-pair merges, changes
    characters or spaces before it encodes, doesn't put a space before the text, or has tokens that go on behind a space.
    """
    parts = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = parts.normalizer_spec
    strings = [p.piece for p in parts.pieces if p.type == p.NORMAL]
    if (parts.trainer_spec.model_type != parts.trainer_spec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix or not rules.escape_whitespaces or parts.trainer_spec.treat_whitespace_as_suffix
            or any(p.type == p.USER_DEFINED for p in parts.pieces) or SPACE_MARK not in strings
            or any(SPACE_MARK in s.lstrip(SPACE_MARK) for s in strings)):
        raise ValueError("the vocabulary's pre-tokens can't be counted apart")
    # The library puts a space before each text, which stands for the first one here. A lone space is in the vocabulary.
    words = [s.replace(SPACE_MARK, " ") for s in strings if s[0] == SPACE_MARK and s != SPACE_MARK]
    encoded = SentencePieceProcessor(model_proto=model).encode([w[1:] for w in words], num_threads=1)
    return frozenset([" ", *(w for w, ids in zip(words, encoded) if len(ids) == 1)])


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that end with a word."""
    at = 0
    while at < len(text):
        cut = WORD_END.search(text, at + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


class TokenCounter:
    """Counts tokens as the library does, without marks for begin and end. Each process needs one only: :func:`counter`."""

    def __init__(self, model: bytes, whole: frozenset[str]):
        self.whole = whole
        self.library = SentencePieceProcessor(model_proto=model)
        self.remembered = lru_cache(1 << 17)(self.merged)

    def merged(self, pre_token: str) -> int:
        return len(self.library.encode(pre_token[1:]))

    def count(self, text: str) -> int:
        if not text:
            return 0
        total = 0
        for block in _blocks(" " + text.replace(SPACE_MARK, " ")):
            found = PRE_TOKEN.findall(block)
            rest = [p for p in found if p not in self.whole]
            total += len(found) - len(rest)
            total += sum(self.remembered(p) if len(p) <= CACHED_CHARS else self.merged(p) for p in rest)
        return total


@cache
def counter(model: bytes, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(model, whole)


def token_count(text: Column, model: bytes) -> Column:
    """The number of tokens of a text under ``model``, the content of a sentencepiece model file. NULL counts as empty."""
    whole = whole_tokens(model)

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        tokens = counter(model, whole)
        return pa.array([tokens.count(t.as_py() or "") for t in texts], pa.int64())

    return of(text)
