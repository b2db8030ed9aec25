"""Text operators against plain-Python versions, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.llm import language_model, repeated_passages, site_boilerplate, source_mixing


@pytest.mark.parametrize("group_pages", [3, 500])
def test_boilerplate_equals_plain_counting(spark, monkeypatch, group_pages):
    monkeypatch.setattr(site_boilerplate, "GROUP_PAGES", group_pages)
    draw = random.Random(3)
    hosts = ["big.example"] * 6 + ["small.example", "", None]
    pages = [(i, draw.choice(hosts), draw.choice([None, [], [f"line {int(draw.expovariate(0.3))}" for _ in range(draw.randrange(12))]])) for i in range(300)]
    pages += [(1000 + i, "few.example", ["same"]) for i in range(4)] + [(2000, "big.example", [f"own {i}" for i in range(50_000)]), pages[0]]
    totals = Counter(host for _, host, _ in pages)
    holders = Counter((host, line) for _, host, lines in pages for line in set(lines or []))
    want = Counter()
    for page, host, lines in pages:
        kept = [x for x in lines or [] if totals[host] < 5 or holders[host, x] <= 0.2 * totals[host]]
        want[page, host, len(lines or []), len(lines or []) - len(kept), "\n".join(kept)] += 1
    df = spark.createDataFrame(pages, "page_id long, host string, lines array<string>").withColumn("common", F.lit(1)).withColumn("group", F.lit("x"))
    assert Counter(map(tuple, site_boilerplate.drop_boilerplate(df).collect())) == want
    assert any(row[3] for row in want)
    assert site_boilerplate.drop_boilerplate(df.limit(0)).count() == 0


def test_texts_without_repeated_passages_keep_all_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"a  b {passage} c", "x", 7), (2, f"{passage}", "y", 8), (3, "as  it\nwas", None, 9), (4, None, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_text string, digest int")
    got = repeated_passages.drop_repeated_passages(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, "a b c", "x", 7), (2, "", "y", 8), *rows[2:]}


def test_mix_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "one two three", "s", -i, "r") for i in range(20)], "doc_id long, text string, source string, _id int, repeat string")
    got = source_mixing.write_out_mix(docs)
    assert got.columns == [*docs.columns, "repeat_"]
    rows = got.collect()
    assert rows and all(r["_id"] == -r["doc_id"] and r["repeat"] == "r" and r["repeat_"] >= 1 for r in rows)


def test_word_counts_of_the_language_model_equal_plain_counting(spark):
    draw = random.Random(8)
    words = ["River", "river", "é", "mill", "a", "b,", "ÀB", *[f"rare{i}" for i in range(60)]]
    rows = [(i, draw.choice([" ", "\n\t"]).join(draw.choices(words, k=draw.randrange(30)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, " ".join(draw.choices(words, k=50_000)))]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*(t or "").translate(lower).split(), None] for i, t in rows}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    got = {r["doc_id"]: r for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got.keys() == tokens.keys() and any(held_out.values())
    for i, ws in tokens.items():
        assert (got[i]["held_out"], got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (held_out[i], len(ws), sum(w in counts for w in ws), total)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in ws))
