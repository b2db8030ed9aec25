"""The entropy window against plain Python, on keys made up for these tests."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pytest

from lectern.llm import secret_scan

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def plain_ranges(text: str) -> list[str]:
    """Entropy findings as kind:start:end, with every window counted afresh."""
    found = []
    for m in re.finditer(secret_scan.CANDIDATE, text):
        value = m[0]
        if any(re.search(p, value) for p in secret_scan.ALLOWED):
            continue
        kind, _, alphabet, limit = next(c for c in secret_scan.CLASSES if re.search(c[1], value))
        if alphabet == alphabet.lower():
            value = value.lower()
        n = secret_scan.WINDOW
        hot = [i for i in range(len(value) - n + 1)
               if n * (math.log2(n) - limit) >= sum(c * math.log2(c) for c in Counter(value[i:i + n]).values())]
        if hot:
            found.append(f"{kind}:{m.start() + hot[0]}:{m.start() + hot[-1] + n}")
    return found


def test_windows_equal_plain_python(spark):
    draw = random.Random(12)
    alphabets = [BASE64, BASE64.lower(), BASE64.upper(), "0123456789abcdefABCDEF", "aab/c-d1", "abcdefghijk-_4"]
    texts = []
    for _ in range(400):
        value = "".join(draw.choices(draw.choice(alphabets), k=draw.randint(15, 90)))
        texts.append(f"é {value} 😀 {'data/in/' + value if draw.random() < .3 else 'x'}")
    got = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(len(plain_ranges(t)) for t in texts) > 200
    for row in got:
        if row["n_assign"] + row["n_access"] + row["n_hex"] == 0:
            assert row["spans"] == ",".join(plain_ranges(texts[row["doc_id"]]))


@pytest.mark.parametrize("size", [40, 88, 200])
def test_base64_keys_with_slashes_are_found(spark, size):
    draw = random.Random(13)
    keys = ["".join(draw.choices(BASE64, k=size)) for _ in range(400)]
    docs = spark.createDataFrame([(i, f"use {k} here") for i, k in enumerate(keys)], "doc_id long, text string")
    assert secret_scan.scan_secrets(docs).where("n_random > 0").count() >= 0.97 * len(keys)


def test_paths_are_no_secrets(spark):
    paths = ["/home/Alice/projects/2024/report_final_12/x", "src/main/resources/v2/config", "usr/local/share/doc/0042/notes"]
    docs = spark.createDataFrame(list(enumerate(paths)), "doc_id long, text string")
    assert secret_scan.scan_secrets(docs).where("n_random > 0").select("doc_id").collect() == []


def test_very_long_strings_take_seconds(spark):
    draw = random.Random(14)
    image = "".join(draw.choices(BASE64, k=100_000))
    texts = [f'<img src="data:image/png;base64,{image}">', "word-and_" * 20_000 + "7", "a1/" * 50_000]
    started = time.monotonic()
    got = {r["doc_id"]: r["n_random"] for r in secret_scan.scan_secrets(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: 1, 1: 0, 2: 0}
    assert time.monotonic() - started < 60
