"""Phrase mining against plain counting, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lectern.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase long, n string"


def plain_phrases(docs, least, longest, top, contained):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    rows = {}
    for (lang, phrase), a in found.items():
        if any(100 * b >= contained * a and len(longer) > len(phrase) and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
               for (other, longer), b in found.items() if other == lang):
            continue
        n = totals[lang]
        score, _, left, right = min((1000 * a * n // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k,
                                     counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase)))
        rows.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right, n))
    return {(lang, rank, phrase.decode(), -a, left, right, n, -score) for lang, found in rows.items()
            for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found)[:top], 1)}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    vocabulary = ["a", "b", "New", "york", "é", "x\x1cy", "😀", "Ω", *(f"w{i}" for i in range(30))]
    rows = []
    for i in range(400):
        words = draw.choices(vocabulary, weights=[8] * 8 + [1] * 30, k=draw.randint(0, 60))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "!"]) for w in words)
        rows.append((i, text, draw.choice(["en", "en", "fr", None, "und", ""]), -1, "clash"))
    rows += [(1000 + i, "one and the same phrase", "fr", -1, "clash") for i in range(60)]
    return rows + [(2000, None, "en", -1, None), (2001, "", None, -1, None), (None, " .. ", "none", -1, None), (2002, "the " * 5000, "en", 0, "")]


@pytest.mark.parametrize(("least", "top", "contained", "sizes"), [
    (5, 2000, 100, {}), (20, 7, 60, {"range_phrases": 2000, "filter_keys": 100})])
def test_phrases_equal_plain_counting(spark, texts, monkeypatch, least, top, contained, sizes):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 700)  # so that counts of several chunks are merged
    docs = spark.createDataFrame(texts, SCHEMA).repartition(4)
    got = collocations.mine_collocations(docs, least=least, top=top, contained=contained, **sizes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert set(map(tuple, got.collect())) == plain_phrases(texts, least, 5, top, contained)


def test_no_phrases_of_no_texts(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 3_000_000_019, 5_000_000_029, 7_000_000_001, 9_000_000_000_011
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)],
                                   "lang string, phrase string, n_words int, n long")
    assert collocations.score_phrases(counts).first()["score"] == 1000 * a * n // (left * right)


def test_summary_keeps_every_frequent_key_in_bounded_memory():
    draw = np.random.default_rng(4)
    rare = draw.permutation(np.repeat(np.arange(1000, 60_000), 2))
    frequent = np.repeat(np.arange(50), 100)
    stream = draw.permutation(np.concatenate([rare, frequent])).astype(np.uint64)
    summary = collocations.Summary(8000, 100)
    for part in np.array_split(stream, 40):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= 8000
    assert set(summary.survivors().tolist()) == set(range(50))
    assert 0 < summary.error < 50 and summary.capacity == 8000


@pytest.mark.parametrize("values", [[0], [1, 255, 256, 2**40], [0, 0, 7]])
def test_whole_numbers_survive_packing(values):
    values = np.array(values, np.uint64)
    assert collocations.from_planes(collocations.planes(values), len(values)).tolist() == values.tolist()
