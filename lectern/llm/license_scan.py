"""Licence scan: a trained paragraph classifier, confirmed against licence texts.

Multinomial logistic regression over hashed words and word pairs tells licence
families apart.  It learns from the notices below, from copies of them with words
left out or replaced, and from a bounded sample of the corpus's own paragraphs as
the class "unknown".  The probability that a family must reach is set on sampled
paragraphs held out from training.  Paragraphs are read in overlapping spans of
several lengths, as a short notice may stand anywhere in a long one.  A span that
looks like a licence counts only if its surroundings hold enough of a notice's
phrases, or if it consists of a family's phrases itself, as a line of a wrapped
notice does.  Between near families, whose notices share most phrases and whose terms
differ, the words that name the terms decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, hash_phrases, hash_words, plain_words, read_table, slices

#: Notices and opening paragraphs of common licences, as they stand in files and pages.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Licensed under the 3-Clause BSD License.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU GPL v2.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "Licensed under the MIT License.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}
#: Words that make a GNU notice one of a stricter or laxer kind, whatever the rest of it looks like.
GNU_KINDS = (("AGPL", rb"\b(affero|agpl)"), ("LGPL", rb"\b(lesser general|library general|lgpl)"))
#: Terms that a Creative Commons notice adds to attribution, in the order in which they are written.
CREATIVE_COMMONS_TERMS = (("-NC", rb"\bnon ?commercial|\bnc\b"), ("-ND", rb"\bno ?deriv|\bnd\b"), ("-SA", rb"\bshare ?alike|\bsa\b"))
FAMILIES = ["unknown", *NOTICES]
BUCKETS = 1 << 14
#: Copies of each notice, and corpus paragraphs, to learn from; as many paragraphs again are held out.
COPIES, SAMPLE = 30, 2000
#: Words of a paragraph that are compared at a time.
SPANS = (10, 20, 40)
SPAN = SPANS[-1]


def _features(hashes: np.ndarray) -> np.ndarray:
    """Bucket of the word that starts at each place, and of the pair that does."""
    pairs = np.r_[hash_phrases(hashes, 2), hashes[-1:]]
    return np.stack([hashes % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS)]).astype(np.int64)


def _vector(words: list[bytes]) -> SparseVector:
    buckets, counts = np.unique(_features(hash_words(words)), return_counts=True)
    return SparseVector(BUCKETS, buckets, counts / counts.sum())


def _varied(words: list[bytes], filler: list[bytes], draw: np.random.Generator) -> list[bytes]:
    """A notice or a piece of it with about one word in ten left out or replaced, among up to as many other words."""
    if len(words) > SPANS[0] and draw.random() < 0.5:
        start = int(draw.integers(0, len(words) - SPANS[0] + 1))
        words = words[start:start + int(draw.integers(SPANS[0], SPAN + 1))]
    chances = draw.random(len(words))
    kept = [w if c > 0.1 else filler[draw.integers(len(filler))] for w, c in zip(words, chances, strict=True) if c > 0.05]
    before, after = draw.multinomial(draw.integers(0, len(words) + 1), [0.5, 0.5]).tolist()
    at = int(draw.integers(0, len(filler)))
    return filler[at:at + before] + (kept or words) + filler[max(0, at - after):at]


def spans_of(words: int) -> list[tuple[int, int]]:
    """(start, end) of a paragraph's spans: of each length, every one half over the next, up to the whole paragraph."""
    spans: list[tuple[int, int]] = []
    for size in SPANS if words else ():
        spans += [(at, min(at + size, words)) for at in range(0, max(1, words - size // 2), size // 2)]
        if words <= size:
            break
    return spans


def train(docs: DataFrame, sample: int = SAMPLE, misses: float = 0.001, seed: int = 17) -> dict:
    """Weights per bucket and family, and the probability that a family must reach.

    At most ``2 * sample`` paragraphs of the corpus are read as examples without a
    licence.  Those that share a three-word phrase with a notice are left out.  Of
    the held-out half, a share of ``misses`` or less reaches the limit.
    """
    phrases = [[np.unique(hash_phrases(hash_words(plain_words(n.encode())), 3)) for n in notices] for notices in NOTICES.values()]
    every = np.concatenate([p for notices in phrases for p in notices])
    # A few times the sample by hash, so that little text reaches the driver however many documents there are.
    draws = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30))
    near = int((1 << 30) * min(1.0, 8 * sample / max(1, docs.count())))
    rows = (docs.where((F.length("text") > 0) & (draws < near))
            .select(draws.alias("draw"), "doc_id", F.substring(F.substring_index("text", "\n", 1), 1, 2000).alias("paragraph"))
            .orderBy("draw", "doc_id").limit(2 * sample).select("paragraph").collect())
    others = [w for r in rows if (w := plain_words(r[0].encode())[:SPAN]) and not np.isin(hash_phrases(hash_words(w), 3), every).any()]
    draw = np.random.default_rng(seed)
    filler = [w for words in others[:200] for w in words] or [b"text"]
    examples = [(0.0, _vector(w[:size])) for w in others[::2] for size in SPANS if size == SPANS[0] or len(w) > size // 2]
    examples = examples or [(0.0, _vector(filler))]
    for label, notices in enumerate(NOTICES.values(), 1):
        for notice in notices:
            words = plain_words(notice.encode())[:SPAN]
            examples += [(float(label), _vector(words))] * 5
            examples += [(float(label), _vector(_varied(words, filler, draw))) for _ in range(COPIES)]
    frame = docs.sparkSession.createDataFrame(examples, ["label", "features"]).coalesce(1)
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, standardization=False).fit(frame)
    model = {"weights": fitted.coefficientMatrix.toArray().T.copy(), "intercept": fitted.interceptVector.toArray(), "phrases": phrases, "every": every}
    known = [1 - family_chances(model, _features(hash_words(w)), np.array(spans_of(len(w))))[:, 0].min() for w in others[1::2]]
    model["least"] = max(0.5, float(np.quantile(known, 1 - misses)) if known else 0.5)
    return model


def family_chances(model: dict, features: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Probability of every family for each span of words, given as (start, end)."""
    sums = np.zeros((features.shape[1] + 1, len(model["intercept"])))
    np.cumsum(model["weights"][features].sum(axis=0), axis=0, out=sums[1:])
    starts, ends = spans.T
    scores = (sums[ends] - sums[starts]) / (2 * (ends - starts))[:, None] + model["intercept"]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _similarity(notices: list[np.ndarray], around: np.ndarray, inside: np.ndarray) -> float:
    """The largest share of a notice's phrases that are ``around``, or the share of those ``inside`` that the notices have."""
    most = max(float(np.isin(notice, around).mean()) for notice in notices)
    return max(most, float(np.isin(inside, np.concatenate(notices)).mean())) if len(inside) else most


def exact_family(family: str, words: list[bytes]) -> str:
    """The member of a group of near families that the notice's own words name."""
    text = b" ".join(words)
    if family.startswith("CC-BY"):
        return "CC-BY" + "".join(term for term, pattern in CREATIVE_COMMONS_TERMS if re.search(pattern, text))
    if family.endswith("GPL"):
        return next((kind for kind, pattern in GNU_KINDS if re.search(pattern, text)), "GPL")
    return family


def find_notices(model: dict, text: bytes | None, overlap: float) -> list[tuple[int, str, float, float]]:
    """(paragraph, family, probability, similarity) of the paragraphs that hold a licence notice."""
    paragraphs = [plain_words(p) for p in (text or b"").split(b"\n")]
    offsets = np.r_[0, np.cumsum([len(p) for p in paragraphs])].tolist()
    spans = [(k, offsets[k] + start, offsets[k] + end) for k, words in enumerate(paragraphs) for start, end in spans_of(len(words))]
    if not spans:
        return []
    every = [w for words in paragraphs for w in words]
    hashes = hash_words(every)
    chances = family_chances(model, _features(hashes), np.array(spans)[:, 1:])
    found: dict[int, tuple[float, float, str]] = {}
    for s in np.flatnonzero(1 - chances[:, 0] >= model["least"]).tolist():
        k, start, end = spans[s]
        around = hash_phrases(hashes[max(offsets[k], start - SPAN):min(offsets[k + 1], end + SPAN)], 3)
        # A few words of a longer paragraph are too little to go by on their own.
        alone = end - start > SPANS[0] or end - start == len(paragraphs[k])
        inside = hash_phrases(hashes[start:end], 3) if alone else around[:0]
        if not np.isin(around, model["every"]).any():
            continue
        best = max((_similarity(notices, around, inside), float(chance), family)
                   for notices, chance, family in zip(model["phrases"], chances[s, 1:], NOTICES, strict=True))
        if best[0] >= overlap:
            near = every[max(offsets[k], start - SPANS[0]):min(offsets[k + 1], end + SPANS[0])]
            best = (*best[:2], exact_family(best[2], near))
            found[k] = max(found.get(k, best), best)
    return [(k, family, chance, same) for k, (same, chance, family) in sorted(found.items())]


def scan_licenses(docs: DataFrame, overlap: float = 0.5, **training) -> DataFrame:
    """Licence notices in every text.

    A paragraph is a line of the text.  Returns one row per paragraph with a notice:
    ``doc_id``, ``paragraph`` (counted from 0), ``family``, ``probability`` and
    ``similarity`` (share of a notice's three-word phrases that stand together in the
    paragraph or, where that is more, share of a span's phrases that the family's
    notices have; at least ``overlap``).  Of several families the most similar counts.

    Null and empty texts have no paragraphs.  Repeated rows are scanned each.  An
    empty table gives an empty result; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, **training))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), binary_values(batch, "text"), strict=True)
                    for hit in find_notices(model.value, text, overlap)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "paragraph", "family", "probability", "similarity"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, paragraph int, family string, probability double, similarity double")


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
