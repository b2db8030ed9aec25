"""Benchmark decontamination: find test items inside training documents.

The test items form an inverted index with BM25 impacts, each item's impacts
divided by its score against itself, so that 1 means that a passage holds all of
the item's words.  Every document is cut into overlapping passages, and every
passage is a query for all items above a threshold.  As in block-max WAND, upper
bounds decide what is opened: the best impacts of a passage's words bound its
score for any item, the best impacts within a block of items bound it for that
block, and only postings of blocks that can reach the threshold are added up.
Items found are then checked for phrases of their question and of their answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, hash_phrases, hash_words, plain_words, read_table, slices

K1, B = 1.2, 0.75
#: Items in one index, and blocks of items that have upper bounds of their own, at most.
INDEX_ITEMS, BLOCKS = 20_000, 64
ANSWER_WORDS, PHRASE_WORDS, LEAST_WORDS = 8, 3, 5
RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def build_index(items: list[tuple[int, str | None]]) -> dict | None:
    """Impacts, upper bounds and phrases of the items, as plain arrays; None without usable items."""
    items = [(i, w) for i, text in items if len(w := plain_words((text or "").encode())) >= LEAST_WORDS]
    if not items:
        return None
    vocabulary: dict[bytes, int] = {}
    terms, owners = [], []
    for k, (_, words) in enumerate(items):
        terms += [vocabulary.setdefault(w, len(vocabulary)) for w in words]
        owners += [k] * len(words)
    lengths = np.bincount(owners)
    keys, counts = np.unique(np.array(terms, np.int64) * len(items) + owners, return_counts=True)
    term, owner = np.divmod(keys, len(items))
    holders = np.bincount(term)
    rarity = np.log1p((len(items) - holders + 0.5) / (holders + 0.5))
    impact = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[owner] / lengths.mean()))
    impact /= np.bincount(owner, impact)[owner]
    best = np.zeros(len(vocabulary) + 1)
    np.maximum.at(best, term, impact)
    block_items = max(4, -(-len(items) // BLOCKS))
    block_best = np.zeros((len(vocabulary) + 1, -(-len(items) // block_items)), np.float32)
    np.maximum.at(block_best, (term, owner // block_items), np.nextafter(impact.astype(np.float32), np.float32(2)))
    starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    parts = []
    for _, words in items:
        hashes = hash_words(words)
        cut = len(words) - min(ANSWER_WORDS, len(words) // 2)
        parts.append([(n := min(PHRASE_WORDS, len(h)), hash_phrases(h, n)) for h in (hashes[:cut], hashes[cut:])])
    return {"ids": np.array([i for i, _ in items], np.int64), "vocabulary": vocabulary, "best": best,
            "starts": starts, "owner": owner, "impact": impact, "block_items": block_items, "block_best": block_best,
            "parts": parts, "passage": max(64, 2 * int(lengths.max()))}


def items_above(index: dict, terms: np.ndarray, open_blocks: np.ndarray, least: float) -> list[tuple[int, float]]:
    """(item position, score) of the items in open blocks that score ``least`` or more for a passage's distinct terms."""
    at = np.concatenate([np.arange(index["starts"][t], index["starts"][t + 1]) for t in terms])
    at = at[open_blocks[index["owner"][at] // index["block_items"]]]
    scores = np.bincount(index["owner"][at], index["impact"][at])
    return [(int(k), float(scores[k])) for k in np.flatnonzero(scores >= least)]


def _overlap(length: int, part: np.ndarray, words: np.ndarray) -> float:
    """Share of a part's phrases, of ``length`` words each, that a passage holds."""
    return float(np.isin(part, hash_phrases(words, length)).mean())


def search_document(index: dict, text: bytes | None, least: float, overlap: float) -> dict[int, tuple[float, float, float]]:
    """Item position -> (score, question overlap, answer overlap) of the best passage that holds the item."""
    words = plain_words(text)
    if len(words) < LEAST_WORDS:
        return {}
    size, step = index["passage"], index["passage"] // 2
    unknown = len(index["vocabulary"])
    count = max(1, -(-(len(words) - step) // step))
    terms = np.full((count + 1) * step, unknown)
    terms[:len(words)] = np.fromiter(map(index["vocabulary"].get, words, repeat(unknown)), np.int64, len(words))
    passages = np.sort(np.lib.stride_tricks.sliding_window_view(terms, size)[::step], axis=1)
    passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = unknown
    starts = np.flatnonzero(index["best"][passages].sum(axis=1) >= least)
    found: dict[int, tuple[float, float, float]] = {}
    for some in np.array_split(starts, 1 + len(starts) // 256):
        bounds = index["block_best"][passages[some]].sum(axis=1) >= least
        for p, open_blocks in zip(some[bounds.any(axis=1)].tolist(), bounds[bounds.any(axis=1)], strict=True):
            hits = items_above(index, passages[p][passages[p] != unknown], open_blocks, least)
            hashes = hash_words(words[p * step:p * step + size]) if hits else None
            for item, score in hits:
                question, answer = (_overlap(*part, hashes) for part in index["parts"][item])
                if question >= overlap and answer >= overlap:
                    found[item] = max(found.get(item, (0.0, 0.0, 0.0)), (score, question, answer))
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.7, overlap: float = 0.5,
                         index_items: int = INDEX_ITEMS) -> DataFrame:
    """Test items that training documents hold.

    Returns one row per document and item found in it: ``doc_id``, ``item_id``,
    ``score`` (BM25 of the best passage as a share of the item's score against
    itself, at least ``least``), ``question_overlap`` and ``answer_overlap`` (shares
    of the three-word phrases of the item's first part and of its last eight words
    that the passage holds, at least ``overlap`` each; a part of two words is one
    phrase).

    Case and ASCII punctuation don't matter.  Documents and items of fewer than
    five words, null texts included, match nothing.  Items are indexed
    ``index_items`` at a time, so the index stays small however many there are;
    each index reads all documents.  Repeated rows give repeated results; empty
    tables give an empty result.  Columns other than doc_id, item_id and text are
    ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    parts = max(1, -(-items.count() // index_items))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if not (index := build_index(sorted((r for r in map(tuple, rows) if r[0] is not None), key=lambda r: (r[0], r[1] or "")))):
            continue
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in slices(batches):
                rows = [(doc, int(index["ids"][item]), *scores)
                        for doc, text in zip(batch.column("doc_id").to_pylist(), binary_values(batch, "text"), strict=True)
                        for item, scores in sorted(search_document(index, text, least, overlap).items())]
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RESULT)
        found = hits if found is None else found.unionByName(hits)
    return found if found is not None else spark.createDataFrame([], RESULT)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """The documents that hold no test item."""
    return docs.join(find_benchmark_items(docs, benchmark, **parameters).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
