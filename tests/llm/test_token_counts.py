"""Token counts against the sentencepiece library itself."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lakeledger.llm import token_counts

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    with open(MODEL_FILE, "rb") as file:
        return file.read()


def odd_texts():
    r = random.Random(2)
    parts = [" ", "  ", " " * 40, "\n", "\t", " ", "▁", "▁▁", "<s>", "</s>", "<unk>", "<0x0A>", "\x00", "the", "The", "thethe",
             "antidisestablishment", "naïve", "日本語", "ñ", "🙂", "é", "1234567", "!!!", "=====", "x" * 70, "ﬁ"]
    yield from ["", " ", "  ", "▁", "a ", " a", "\n", *parts]
    for _ in range(500):
        yield "".join(r.choice(parts) + r.choice(["", " ", " "]) for _ in range(r.randint(1, 30)))


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_counts_equal_the_library(model, monkeypatch, block):
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", block)
    library = SentencePieceProcessor(model_proto=model)
    counter = token_counts.TokenCounter(model, token_counts.whole_tokens(model))
    for text in odd_texts():
        assert counter.count(text) == len(library.encode(text)), repr(text)


def test_whole_tokens_hold_most_common_words(model):
    whole = token_counts.whole_tokens(model)
    assert {" the", " of", " and", " "} <= whole
    assert len(whole) > 10_000 and all(t[0] == " " for t in whole)


def test_column_with_missing_texts_and_no_rows(spark, model):
    docs = spark.createDataFrame([(1, "the end"), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    counted = docs.select("doc_id", token_counts.token_count(docs.text, model).alias("n"))
    assert sorted(map(tuple, counted.collect())) == [(1, 2), (2, 0), (3, 0), (3, 0)]
    assert counted.limit(0).count() == 0


def test_models_whose_words_can_not_be_told_apart_are_refused(model):
    parts = sentencepiece_model_pb2.ModelProto.FromString(model)
    parts.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        token_counts.whole_tokens(parts.SerializeToString())
