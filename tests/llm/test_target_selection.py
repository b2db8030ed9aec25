"""The draw towards a target text against a plain version, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from lectern.llm import target_selection

SCHEMA = "doc_id long, text string, weight string, rank long"


def plain_draw(docs, target, percent, least_words, shortest, longest, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]

    corpus = Counter(b for _, t, *_ in docs for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s_all, t_all = corpus.total(), wanted.total()
    rows = []
    for doc_id, text, *_ in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    words = ["Model", "data", "x1", "é", "漢字", "of", "The", "cat", "dog", "sat", "mat", "Ärger"]
    rows = [(i, "".join(w + draw.choice([" ", "-", "! "]) for w in draw.choices(words, k=draw.randint(0, 60))), "clash", 7) for i in range(500)]
    # Repeated rows, a missing id, and texts without words.
    return rows + rows[:20] + [(None, "data " * 30, None, None), (900, None, None, None), (901, "", None, None), (902, "?! ", None, 1), (903, "cat " * 30_000, "", 1)]


@pytest.mark.parametrize("parameters", [
    {}, {"percent": 37, "least_words": 3, "shortest": 1, "longest": 3, "buckets": 50, "seed": 1},
    {"percent": 100, "least_words": 0}, {"percent": 0}])
def test_draw_equals_plain_version(spark, texts, parameters):
    target = ["The cat sat", "of the DATA model", None, ""]
    settings = {"percent": 10, "least_words": 20, "shortest": 1, "longest": 1, "buckets": 10_000, "seed": 2024} | parameters
    got = target_selection.select_like_target(spark.createDataFrame(texts, SCHEMA).repartition(5),
                                              spark.createDataFrame([(t,) for t in target], "text string"), **parameters)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == plain_draw(texts, target, **settings)


def test_empty_tables(spark, texts):
    nothing = spark.createDataFrame([], SCHEMA)
    assert target_selection.select_like_target(nothing, nothing).count() == 0
    assert target_selection.select_like_target(spark.createDataFrame(texts, SCHEMA), nothing).where("rank is not null").count() > 0


@pytest.mark.parametrize("accuracy", [10_000, 3])
def test_cutoff_is_exact_even_from_a_rough_sketch(spark, monkeypatch, accuracy):
    monkeypatch.setattr(target_selection, "ACCURACY", accuracy)
    values = sorted(((i * i) % 997 for i in range(5000)), reverse=True)
    rows = spark.createDataFrame([(v,) for v in values], "score long").repartition(6)
    for wanted in (1, 2, 777, 4999, 5000):
        assert target_selection.largest_scores(rows, "score", wanted) == values[wanted - 1]
    assert target_selection.largest_scores(rows, "score", 0) is None
