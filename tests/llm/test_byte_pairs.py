"""Byte-pair encoding against the tokenizers library, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lectern.llm import byte_pairs

SCHEMA = "doc_id long, text string, tokens string, key long"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load_vocabulary()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    alphabets = ["ab", "aehilnorst", "=-_/.*#<>|w", "aé漢字😀ΑΣ'ſ1  \x1cͅİß</w>", "0123456789 abcdef"]
    rows = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(0, 80))) for _ in range(3000)]
    rows += ["".join(chr(draw.choice([draw.randrange(0xD800), draw.randrange(0xE000, 0x110000)])) for _ in range(30)) for _ in range(300)]
    return [*rows, None, "", " \n", "a<|endoftext|>b <|startoftext|>", "<|endoftext", "It's we'LL don't", "ab" * 20_000, "word " * 50_000, rows[0]]


def test_tokens_and_texts_equal_the_library(spark, texts, vocabulary):
    library = Tokenizer.from_str(vocabulary.definition)
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows = {r["doc_id"]: r for r in byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert np.frombuffer(rows[i]["tokens"], "<u4").tolist() == want.ids
        assert rows[i]["decoded"] == library.decode(want.ids, skip_special_tokens=False)


def test_words_come_back(spark, vocabulary):
    docs = spark.createDataFrame([(1, "Große Bücher, <|endoftext|>\n漢字 x")], "id long, body string")
    encoded = byte_pairs.encode_texts(docs, vocabulary, key="id", text="body")
    assert byte_pairs.decode_tokens(encoded, vocabulary, key="id", readable=True).first()["decoded"] == "große bücher , <|endoftext|> 漢字 x "


def test_most_words_need_no_merging(vocabulary):
    words = "the school keeps records of every student who pays tuition and takes exams".split()
    merged = []
    vocabulary.merge, merge = lambda w: merged.append(w) or merge(w), vocabulary.merge
    try:
        vocabulary.encode_words([*words, "ththinin"])
    finally:
        del vocabulary.merge
    assert len(merged) <= 2


def test_nothing_to_encode(spark, vocabulary):
    encoded = byte_pairs.encode_texts(spark.createDataFrame([], SCHEMA), vocabulary)
    assert byte_pairs.decode_tokens(encoded, vocabulary).count() == 0
    assert vocabulary.encode_words([]) == []
