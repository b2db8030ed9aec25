"""Substring de-duplication: words inside passages that occur more than once.

A passage is a window of consecutive words.  All suffixes of the corpus that
agree on a window's length are leaves below one deep node of its suffix tree, so
the tree can be built in parts, as long as such suffixes meet in one part:

1. A suffix belongs to the rarest-looking short phrase in its first window, the
   one with the lowest hash.  Neighbouring suffixes mostly share that phrase, so
   one segment of text carries all of them, instead of a window for each.
   Segments whose phrase occurs only once are dropped: nothing there repeats.
2. Equal segments are counted and go on as one.
3. Segments are dealt by phrase into groups that fit into memory.  Each group
   grows its subtree from the root, and follows only branches with two or more
   leaves.  Those that reach the window's length are the repeats.  A phrase with
   too many different segments for one group is split by the longest prefix, the
   whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, hash_phrases, hash_words, mix, read_table, slices, stored

WINDOW, PHRASE = 35, 8
#: Different segments in one subtree.
GROUP = 40_000


def segments(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, phrase) of each run of windows with the same lowest phrase."""
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    phrases = hash_phrases(hashes, min(PHRASE, window))
    choice = np.lib.stride_tricks.sliding_window_view(phrases, window - min(PHRASE, window) + 1).argmin(axis=1)
    place = choice + np.arange(len(choice))
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return first, np.diff(np.r_[first, len(place)]), phrases[place[first]].astype(np.int64)


def _scan(window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, digests, keys = [], [], []
            for text in binary_values(batch, "text"):
                words = (text or b"").split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                keys.append(segments(hash_words(words), window)[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_words", "sha256", "keys"])
    return scan


def _cut(window: int):
    """One row per chosen segment: its place, its phrase, and the words that its windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            rows: list[tuple] = []
            for doc, text, chosen in zip(batch.column("doc_id").to_pylist(), binary_values(batch, "text"),
                                         batch.column("chosen").to_pylist(), strict=True):
                words = (text or b"").split()
                first, count, keys = (x.tolist() for x in segments(hash_words(words), window))
                for k in chosen:
                    body = b" ".join(words[first[k]:first[k] + count[k] + window - 1])
                    rows.append((doc, first[k], count[k], keys[k], xxhash.xxh3_128_digest(body), body))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "first", "windows", "key", "digest", "body"])
    return cut


def repeated_suffixes(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which suffixes share their first ``window`` words with another one.

    The subtree grows by a phrase at a time; a branch with a single leaf ends.
    """
    node = np.zeros(len(starts), np.uint64)
    alive = np.arange(len(starts))
    for depth in range(0, window, PHRASE):
        step = min(PHRASE, window - depth)
        labels = hash_phrases(hashes, step)
        node = mix(node * np.uint64(0x9E3779B97F4A7C15) + labels[starts[alive] + depth])
        _, place, leaves = np.unique(node, return_inverse=True, return_counts=True)
        alive, node = alive[leaves[place] > 1], node[leaves[place] > 1]
    found = np.zeros(len(starts), bool)
    found[alive] = True
    return found


def _subtree(window: int):
    """(digest, mask): which windows of each segment repeat in another one of the group."""
    def grow(group: pa.Table) -> pa.Table:
        bodies = [b.split() for b in group.column("body").to_pylist()]
        count = group.column("windows").to_numpy()
        offsets = np.r_[0, np.cumsum([len(b) for b in bodies])]
        hashes = hash_words([w for b in bodies for w in b])
        owner = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(owner)) - np.repeat(np.r_[0, np.cumsum(count)[:-1]], count)
        found = repeated_suffixes(hashes, offsets[owner] + within, window)
        masks = np.zeros(len(count), np.int64)
        np.bitwise_or.at(masks, owner[found], np.int64(1) << within[found])
        return pa.table({"digest": group.column("digest"), "mask": masks})
    return grow


def _whole_windows(window: int):
    """(digest, place, prefix) for every window of a segment; the prefix is the whole window's hash."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for digest, body in zip(batch.column("digest").to_pylist(), batch.column("body").to_pylist(), strict=True):
                words = body.split()
                prefixes = [xxhash.xxh3_128_digest(b" ".join(words[i:i + window])) for i in range(len(words) - window + 1)]
                yield pa.RecordBatch.from_arrays([pa.array([digest] * len(prefixes), pa.binary()), pa.array(range(len(prefixes)), pa.int32()),
                                                  pa.array(prefixes, pa.binary())], ["digest", "place", "prefix"])
    return unfold


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            removed, digests, kept_texts = [], [], []
            for text, repeats in zip(binary_values(batch, "text"), batch.column("repeats").to_pylist(), strict=True):
                words = (text or b"").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for repeat in repeats:
                    starts = np.array([repeat["first"] + k for k in range(63) if repeat["mask"] >> k & 1])
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                covered = np.cumsum(edges[:-1]) > 0
                kept = b" ".join(w for w, gone in zip(words, covered.tolist(), strict=True) if not gone)
                removed.append(int(covered.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                kept_texts.append(kept.decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests),
                                              pa.array(kept_texts)], ["doc_id", "n_removed", "kept_sha256", "kept_text"])
    return remove


def _scan_and_clean(docs: DataFrame, window: int, group: int) -> tuple[DataFrame, DataFrame]:
    """All documents as scanned, and those that lose words, with the words they keep."""
    if not PHRASE <= window <= PHRASE + 62:
        raise ValueError(f"window must be between {PHRASE} and {PHRASE + 62} words")
    docs = docs.select("doc_id", "text")
    scanned = stored(docs.mapInArrow(_scan(window), "doc_id long, n_words long, sha256 string, keys array<long>"), "passages")
    places = scanned.select("doc_id", F.posexplode("keys").alias("place", "key"))
    # Written out, so that the join has shuffles of its own and Spark can split a phrase that very many texts share.
    again = stored(places.groupBy("key").count().where("count > 1").select("key"), "passages")
    chosen = (places.join(again, "key").groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("chosen")))
    suspects = stored(docs.join(chosen, "doc_id"), "passages")

    pieces = suspects.mapInArrow(_cut(window), "doc_id long, first long, windows long, key long, digest binary, body binary")
    different = stored(pieces.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.min("windows").alias("windows"),
                                                           F.min("body").alias("body")), "passages")
    crowded = different.groupBy("key").count().where(F.col("count") > group).select("key")
    single = different.where("copies = 1")
    groups = max(1, -(-2 * different.count() // group))
    ordinary = different.join(crowded, "key", "left_anti").withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups)))
    masks = ordinary.groupBy("group").applyInArrow(_subtree(window), "digest binary, mask long")
    if crowded.limit(1).count():
        unfolded = stored(different.join(crowded, "key").select("digest", "body")
                          .mapInArrow(_whole_windows(window), "digest binary, place int, prefix binary"), "passages")
        met = stored(unfolded.groupBy("prefix").count().where("count > 1").select("prefix"), "passages")
        masks = masks.unionByName(unfolded.join(met, "prefix").groupBy("digest")
                                  .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask")))
    # Every window of a segment that occurs twice as a whole repeats.
    whole = different.where("copies > 1").select("digest", F.expr("shiftleft(1L, cast(windows as int)) - 1").alias("mask"))
    masks = masks.join(single, "digest", "left_semi").where("mask != 0").unionByName(whole)
    repeats = (pieces.select("doc_id", "first", "digest").join(masks, "digest").groupBy("doc_id")
               .agg(F.collect_set(F.struct("first", "mask")).alias("repeats")))
    cleaned = (suspects.select("doc_id", "text").join(repeats, "doc_id")
               .mapInArrow(_remove(window), "doc_id long, n_removed long, kept_sha256 string, kept_text string"))
    return scanned, cleaned


def find_repeated_passages(docs: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """What each document loses when all repeated passages go.

    A word goes when it lies in a window of ``window`` consecutive words whose
    sequence also starts anywhere else, in the same document or another one, as
    the documents are given.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words, joined by
    single spaces).

    Null and short texts have no windows and stay as they are.  Repeated rows are
    repeats of each other; doc_id must not be null and names one text.  An empty
    table gives an empty result; other columns are ignored.
    """
    scanned, cleaned = _scan_and_clean(docs, window, group)
    return (scanned.drop("keys").join(cleaned.drop("kept_text"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """The documents without repeated passages; a text that loses words keeps the rest, joined by single spaces."""
    cleaned = _scan_and_clean(docs, window, group)[1].select("doc_id", "kept_text")
    text = F.coalesce(cleaned["kept_text"], docs["text"]).alias("text")
    return (docs.join(cleaned, docs["doc_id"] == cleaned["doc_id"], "left")
            .select(*[text if c == "text" else docs[c] for c in docs.columns]))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of 35 words found elsewhere too."""
    return find_repeated_passages(read_table(spark, root, "documents"))
