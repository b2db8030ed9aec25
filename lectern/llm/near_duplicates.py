"""Near duplicates: MinHash bands propose, a sequential Bayesian test prunes, full sets confirm.

1. Every text gets a MinHash signature over its five-word phrases.  Texts with
   the same phrases are one text from here on.
2. Texts that agree on a band of the signature are candidates.  The connected
   groups that candidates form are small next to the corpus, and every possible
   link lies inside one group.
3. Within a group, signatures are compared a batch at a time.  A pair is dropped
   as soon as the probability that it reaches the threshold, given the matches so
   far, is below the chosen miss probability.  Survivors are confirmed on their
   full phrase sets, unless links already found join them.
4. Connected components of the confirmed links are the classes.

A group too large for one task is dealt into blocks.  The blocks are joined by
one visitor each; then every text that is still outside the group's main class
visits the other blocks that hold a candidate for it, so that no pair of candidates
of different classes goes unseen.  A block's visitors are dealt into chunks, and a
task compares one block with one chunk, however large the group is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, hash_phrases, hash_words, mix, read_table, slices
from lectern.operators.components import connected_components

PHRASE_WORDS = 5
#: Signature positions in a band.
ROWS = 5
#: Signature positions compared before each decision.
BATCH = 24
BLOCK_DOCUMENTS, BLOCK_PHRASES = 4096, 2_000_000


def bands_for(percent: int, miss: float) -> int:
    """Bands with which a pair at the threshold agrees on none with a probability of ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-(percent / 100)**ROWS)) if percent < 100 else 1


@cache
def _factors(bands: int) -> np.ndarray:
    """One odd factor per signature position; each makes a hash function."""
    return np.random.default_rng(20).integers(1, 2**63, (bands * ROWS, 1)).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def phrase_set(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word phrases; a shorter text is one phrase, no words are none."""
    words = hash_words((text or b"").lower().split())
    return np.unique(hash_phrases(words, max(1, min(PHRASE_WORDS, len(words)))))


def signature(phrases: np.ndarray, bands: int) -> np.ndarray:
    """For each of the hash functions, its smallest value over the set."""
    factors = _factors(bands)
    least = np.full(len(factors), np.uint64(2**64 - 1))
    for start in range(0, len(phrases), 4096):
        np.minimum(least, (factors * phrases[start:start + 4096]).min(axis=1), out=least)
    return least


def _fingerprints(docs: DataFrame, n_bands: int) -> DataFrame:
    """Size, digest and hashed bands of every text's phrase set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(n_bands, dtype=np.uint64)
        for batch in slices(batches):
            sizes, digests, bands = [], [], []
            for text in binary_values(batch, "text"):
                phrases = phrase_set(text)
                sizes.append(len(phrases))
                digests.append(xxhash.xxh3_128_digest(phrases.tobytes()) if len(phrases) else None)
                rows = signature(phrases, n_bands).reshape(n_bands, ROWS) if len(phrases) else np.zeros((0, ROWS), np.uint64)
                bands.append(mix(mix(rows).sum(axis=1) + salt[:len(rows)]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, digest binary, bands array<long>")


def fewest_matches(threshold: float, miss: float, positions: int) -> list[int]:
    """After each batch, the matches that a pair needs to stay.

    With a uniform prior, the similarity after m matches in n positions follows
    Beta(m + 1, n - m + 1), and it exceeds t with the probability that a
    binomial of n + 1 trials at t is at most m.
    """
    needed = []
    for n in range(BATCH, positions + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        needed.append(m)
    return needed


class _Classes:
    """Union-find over the positions of one block."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        self.parent[max(a, b)] = min(a, b)


def _confirmed(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """For each other set, whether 100 * intersection >= percent * union."""
    joined = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    sizes = np.array([len(x) for x in others])
    shared = np.add.reduceat(found, np.r_[0, np.cumsum(sizes)[:-1]], dtype=np.int64)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def block_links(sets: list[np.ndarray], labels: np.ndarray, visits: np.ndarray, percent: int,
                miss: float) -> list[tuple[int, int]]:
    """Links that join the classes of one block: enough of them to connect all that are linked.

    Rows with equal ``labels`` are known to be in one class.  If any row visits,
    only pairs of a visitor and another row are compared.
    """
    bands = bands_for(percent, miss)
    needed = fewest_matches(percent / 100, miss, bands * ROWS)
    signatures = np.stack([signature(s, bands) for s in sets])
    classes, links = _Classes(len(sets)), []
    first: dict[int, int] = {}
    for i, label in enumerate(labels.tolist()):
        classes.join(i, first.setdefault(label, i))
    some_visit = bool(visits.any())
    for i in range(1, len(sets)):
        near = np.arange(i)
        if some_visit:
            near = near[visits[:i] != visits[i]]
        matches = np.zeros(len(near), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches = matches + (signatures[near, part] == signatures[i, part]).sum(axis=1)
            near, matches = near[matches >= least], matches[matches >= least]
        near = near[np.argsort(-matches, kind="stable")]
        take = 1
        while len(near):
            mine = classes.find(i)
            near = np.array([j for j in near.tolist() if classes.find(j) != mine], np.int64)
            now, near = near[:take], near[take:]
            if len(now):
                for j in now[_confirmed(sets[i], [sets[j] for j in now], percent)].tolist():
                    if classes.find(i) != classes.find(j):
                        classes.join(i, j)
                        links.append((i, j))
            take = 256
    return links


def _links(members: DataFrame, percent: int, miss: float) -> DataFrame:
    """(src, dst) links inside every (cluster, block, chunk) of members (doc_id, text, label, visits)."""

    def compare(block: pa.Table) -> pa.Table:
        ids = block.column("doc_id").to_numpy()
        links = block_links([phrase_set(t) for t in binary_values(block, "text")],
                            block.column("label").to_numpy(), block.column("visits").to_numpy(), percent, miss)
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"src": ids[ends[:, 0]], "dst": ids[ends[:, 1]]})

    return members.groupBy("cluster", "block", "chunk").applyInArrow(compare, "src long, dst long")


def find_near_duplicates(docs: DataFrame, percent: int = 85, miss: float = 1e-6,
                         block_documents: int = BLOCK_DOCUMENTS, block_phrases: int = BLOCK_PHRASES) -> DataFrame:
    """The class of every document under links of ``percent`` similarity or more.

    Two documents are linked when their sets of five-word phrases (letters A to Z
    in lower case) have an intersection of at least ``percent`` % of their union.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id that links reach) and ``kept`` (whether that
    is the document itself).

    A text of fewer than five words is one phrase; a null text or one without
    words has none and is linked with nothing.  Repeated rows share a class.  An
    empty table gives an empty result; other columns are ignored.  A pair at the
    threshold agrees on no band with a probability of ``miss`` at most: a lower
    threshold takes more bands.
    """
    prints = _fingerprints(docs, bands_for(percent, miss)).checkpoint()
    texts = (prints.where("digest is not null").groupBy("digest")
             .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")).checkpoint())
    # One row per distinct text and band, and the smallest text in each bucket.
    banded = (prints.join(texts.select("doc_id", "digest"), ["doc_id", "digest"], "left_semi")
              .select("doc_id", F.explode("bands").alias("bucket")))
    buckets = banded.groupBy("bucket").agg(F.min("doc_id").alias("dst"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(buckets, "bucket").select(F.col("doc_id").alias("src"), "dst").where("src != dst").distinct()
    near = near.checkpoint()
    nodes = near.select(F.explode(F.array("src", "dst")).alias("node"))
    clusters = connected_components(nodes, near).withColumnRenamed("component", "cluster")

    members = clusters.join(texts, F.col("node") == F.col("doc_id")).select("doc_id", "cluster", "n_shingles")
    sizes = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / block_documents, F.sum("n_shingles") / block_phrases)).alias("blocks"))
    members = (members.join(sizes, "cluster")
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).checkpoint())

    def with_text(rows: DataFrame) -> DataFrame:
        return rows.join(docs.select("doc_id", "text"), "doc_id")

    alone = members.withColumns({"label": F.col("doc_id"), "visits": F.lit(False), "chunk": F.lit(0)})
    links = _links(with_text(alone), percent, miss).checkpoint()
    if members.where("blocks > 1").limit(1).count():
        links = _across_blocks(members.where("blocks > 1"), banded, links, with_text, percent, miss, block_documents, block_phrases)

    nodes = texts.select(F.col("doc_id").alias("node"))
    linked = links.select(F.explode(F.array("src", "dst")).alias("node"))
    classes = connected_components(linked, links)
    classes = (texts.select("doc_id", "digest").join(classes, F.col("doc_id") == F.col("node"), "left")
               .select("digest", F.coalesce("component", "doc_id").alias("class_id")))
    return (prints.join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _across_blocks(members: DataFrame, banded: DataFrame, links: DataFrame, with_text, percent: int, miss: float,
                   block_documents: int, block_phrases: int) -> DataFrame:
    """Links found so far, and those between documents of different blocks of a group."""

    def labelled() -> DataFrame:
        nodes = members.select(F.col("doc_id").alias("node"))
        inside = links.join(members.select(F.col("doc_id").alias("src")), "src", "left_semi")
        return members.join(connected_components(nodes, inside).select(F.col("node").alias("doc_id"),
                                                                       F.col("component").alias("label")), "doc_id")

    def visit(rows: DataFrame, visitors: DataFrame) -> DataFrame:
        """Compare every block with its visitors, a chunk of them at a time."""
        chunks = visitors.groupBy("cluster", "block").agg(F.ceil(F.greatest(
            F.count("*") / block_documents, F.sum("n_shingles") / block_phrases)).alias("chunks"))
        chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks"))
        columns = [*rows.columns, "chunk", "visits"]
        both = (rows.join(chunks, ["cluster", "block"])
                .withColumns({"chunk": F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)), "visits": F.lit(False)}).select(columns)
                .unionByName(visitors.join(chunks, ["cluster", "block"])
                             .withColumns({"chunk": chunk, "visits": F.lit(True)}).select(columns)))
        return links.unionByName(_links(with_text(both), percent, miss)).checkpoint()

    rows = labelled().checkpoint()
    largest = Window.partitionBy("cluster", "block").orderBy(F.desc("n"), "doc_id")
    hosts = (rows.groupBy("cluster", "block", "blocks", "label")
             .agg(F.count("*").alias("n"), F.min_by(F.struct("doc_id", "n_shingles"), "doc_id").alias("host"))
             .select("cluster", "block", "blocks", "label", "n", "host.*")
             .withColumn("place", F.row_number().over(largest)).where("place = 1").drop("place", "n"))
    links = visit(rows, hosts.withColumn("block", F.pmod(F.col("block") + 1, F.col("blocks"))).select(rows.columns))
    rows = labelled().checkpoint()
    main = (rows.groupBy("cluster", "label").agg(F.count("*").alias("n")).groupBy("cluster")
            .agg(F.max_by("label", F.struct("n", "label")).alias("main")))
    outside = rows.join(main, "cluster").where("label != main").select(rows.columns)
    # The blocks of each bucket as one sorted array: a text's buckets mostly name the same ones.
    places = (banded.join(rows.select("doc_id", "block"), "doc_id").groupBy("bucket")
              .agg(F.array_sort(F.collect_set("block")).alias("places")).where(F.size("places") > 1))
    visits = (banded.join(outside.select("doc_id"), "doc_id", "left_semi").join(places, "bucket")
              .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("places")))
    visitors = (outside.withColumnRenamed("block", "home").join(visits, "doc_id")
                .withColumn("block", F.explode("places")).where("block != home").select(rows.columns))
    return visit(rows, visitors.checkpoint())


def drop_near_duplicates(docs: DataFrame, **parameters) -> DataFrame:
    """One document of each class of near duplicates."""
    dropped = find_near_duplicates(docs, **parameters).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near duplicates among all documents."""
    return find_near_duplicates(read_table(spark, root, "documents"))
