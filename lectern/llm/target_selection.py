"""Selection of documents that read like a target text, by importance resampling.

Every text is a bag of n-grams, hashed into buckets.  A bucket's gain is the log
ratio of its frequency in the target to that in the whole corpus, and a document's
weight is the mean gain of its n-grams, looked up in one array.  Gumbel noise, fixed
by the document's id, turns the largest scores into a draw without replacement
whose chances follow the weights.

The cutoff is found without sorting the corpus.  A quantile sketch brackets it, exact
counts outside the bracket confirm that it lies within or widen the bracket, and
only the scores in the bracket are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, read_table, slices
from lectern.operators.dense_ids import assign_dense_ids

BUCKETS = 10_000
#: Lengths of the n-grams.
SHORTEST, LONGEST = 1, 1
#: Documents drawn, in percent of those with enough words.
PERCENT, LEAST_WORDS = 10, 20
SEED = 2024
#: Accuracy of the quantile sketch: ranks are off by one part in this many.
ACCURACY = 10_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(text: bytes | None, shortest: int, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of ``shortest`` to ``longest`` of them."""
    words = _WORD.findall((text or b"").lower())
    runs = [words if n == 1 else [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
            for n in range(shortest, longest + 1)]
    hashes = np.fromiter((h for run in runs for h in map(crc32, run)), np.int64, sum(map(len, runs)))
    return len(words), hashes % buckets


def bucket_counts(texts: DataFrame, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            found = [features(t, shortest, longest, buckets)[1] for t in binary_values(batch, "text")]
            counts += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"]] = rows["n"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share of the target to that of the corpus."""
    size, t_all, s_all = len(corpus), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for t, s in zip(target.tolist(), corpus.tolist(), strict=True)], np.int64)


def largest_scores(rows: DataFrame, score: str, wanted: int) -> int | None:
    """The score of the row in place ``wanted`` when sorted from the largest; None if there are fewer rows.

    ``score`` is a whole number.  The bracket holds a fixed share of the rows, and
    equal scores in it are counted together before they are sorted.
    """
    total = rows.count()
    if not 0 < wanted <= total:
        return None
    value, slack = F.col(score), 2 / ACCURACY
    while True:
        share = 1 - wanted / total
        low, high = rows.agg(*[F.percentile_approx(value, F.lit(min(1.0, max(0.0, share + d))), F.lit(ACCURACY))
                               for d in (-slack, slack)]).first()
        above, within = rows.agg(F.count_if(value > high), F.count_if(value.between(low, high))).first()
        if above < wanted <= above + within:
            break
        slack *= 8
    place = above
    # Weights and noise bound the scores to some ten thousand whole numbers.
    for found, n in rows.where(value.between(low, high)).groupBy(score).count().orderBy(F.desc(score)).collect():
        place += n
        if place >= wanted:
            return found
    raise AssertionError("the bracket holds the place looked for")


def select_like_target(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                       shortest: int = SHORTEST, longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, those most like ``target``.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, with
    A to Z in lower case.  Returns one row per input row: ``doc_id``, ``n_features``,
    ``weight`` (mean gain in thousandths, rounded down), ``score`` (with noise) and
    ``rank`` (1 for the largest score; null if not drawn).

    Null and empty texts have no n-grams, weigh 0 and are never drawn.  Equal scores
    go by the smaller doc_id; repeated rows are drawn each.  A null doc_id gets its noise
    from the empty text and ranks before others of its score.  An empty target makes all
    gains depend on the corpus alone; an empty table gives an empty result.  Other columns
    are ignored.
    """
    gains = bucket_gains(bucket_counts(target, shortest, longest, buckets), bucket_counts(docs, shortest, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(t, shortest, longest, buckets) for t in binary_values(batch, "text")]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for _, f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in ([n for n, _ in found], [len(f) for _, f in found], weights))],
                ["doc_id", "n_words", "n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint())
    columns = ["doc_id", "n_features", "weight", "score"]
    able = F.col("n_words") >= least_words
    wanted = percent * scored.where(able).count() // 100
    cutoff = largest_scores(scored.where(able), "score", wanted)
    if cutoff is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    ahead = able & (F.col("score") >= cutoff)
    ranked = assign_dense_ids(scored.where(ahead).select(columns), [F.desc("score"), F.asc("doc_id")], id_col="rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
            .unionByName(scored.where(~ahead).select(*columns, F.lit(None).cast("long").alias("rank"))))


def target_selection_job(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return select_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
