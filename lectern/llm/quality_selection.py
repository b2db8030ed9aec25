"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed words and runs of punctuation are counted:
one over documents labelled as good, one over all documents.  A document's importance
weight is the ratio of its probabilities under the two.  Adding Gumbel noise to
the logarithm and keeping the k largest draws k documents without replacement,
with chances in proportion to the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.words import binary_values, hash_phrases, hash_words, read_table, slices

BUCKETS = 1 << 18
#: Lengths of the n-grams.  Pairs of words are mostly new in every text and blur the weights here.
LENGTHS = (1,)
#: Occurrences that the good text is taken to have of every n-gram beforehand, at the rate of all text.
PRIOR = 5.0
#: Labelled documents that the model of good text learns from, at most.
LABELLED = 200_000
#: Documents are weighed as passages of this many n-grams, so that length doesn't decide.
PASSAGE = 256

_TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")


def features(text: bytes | None) -> np.ndarray:
    """Buckets of the text's n-grams of words and runs of punctuation."""
    hashes = hash_words(_TOKEN.findall((text or b"").lower()))
    return (np.concatenate([hash_phrases(hashes, n) for n in LENGTHS]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, good: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its probability in the good documents to that in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            wanted = np.isin(batch.column("doc_id").to_numpy(zero_copy_only=False), good)
            for is_good, text in zip(wanted.tolist(), binary_values(batch, "text"), strict=True):
                buckets, seen = np.unique(features(text), return_counts=True)
                counts[1, buckets] += seen
                if is_good:
                    counts[0, buckets] += seen
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["bucket", "good", "all"])

    rows = (docs.select("doc_id", "text").mapInArrow(count, "bucket long, good long, all long")
            .groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("all").alias("all")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[:, rows["bucket"]] = rows[["good", "all"]].to_numpy().T
    expected = counts[1] * counts[0].sum() / max(1.0, counts[1].sum())
    return np.log((counts[0] + PRIOR) / (expected + PRIOR))


def _id_table(spark: SparkSession, ids: list[int]) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "doc_id long")


def keep_largest(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Adds ``kept`` to mark the given share of rows with the largest keys, exactly.

    Approximate percentiles leave a narrow band of keys around the cut, and only
    the rows in that band are ranked.
    """
    slack = 2e-4
    total, low, high = rows.agg(
        F.count("*"), *[F.percentile_approx(key, F.lit(min(1.0, max(0.0, 1 - share + d))), F.lit(10_000)) for d in (-slack, slack)]
    ).first()
    if not total:
        return rows.withColumn("kept", F.lit(True))
    wanted = round(total * share) - rows.where(F.col(key) > high).count()
    between = F.col(key).between(low, high)
    ranked = (rows.where(between)
              .withColumn("_rank", F.row_number().over(Window.orderBy(F.desc(key), "doc_id")))
              .withColumn("kept", F.col("_rank") <= wanted).drop("_rank"))
    return rows.where(~between).withColumn("kept", F.col(key) > high).unionByName(ranked)


def select_by_quality(docs: DataFrame, labels: DataFrame, share: float | None = None, keep_good: float = 0.99,
                      labelled: int = LABELLED, seed: int = 17) -> DataFrame:
    """Draw the documents that read most like those labelled as good.

    ``labels`` has doc_id, quality and toxic; good documents have quality 1 and
    aren't toxic.  A fifth of them is held out from the model.  ``share`` of all
    documents stay; by default, as many as weigh what ``keep_good`` of the held-out
    good ones reach.  Returns one row per input row: ``doc_id``,
    ``n_features``, ``log_weight`` (of a passage of standard length), ``sort_key``
    (with noise) and ``kept``.

    Null and empty texts have no n-grams and weigh least.  Without good labels all
    weights are equal and every document stays.  Equal keys are decided by doc_id.
    An empty table gives an empty result; other columns are ignored.
    """
    is_good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    named = (labels.where(is_good & F.col("doc_id").isNotNull()).select("doc_id").distinct()
             .withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).orderBy("draw", "doc_id").limit(labelled))
    good, held_out = [], []
    for doc_id, draw in named.collect():
        (held_out if draw % 5 == 0 else good).append(doc_id)
    ratios = log_ratios(docs, np.array(good, np.int64)) if good else np.zeros(BUCKETS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(t) for t in binary_values(batch, "text")]
            weights = [float(ratios[f].mean() * PASSAGE) if len(f) else -1e9 for f in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(f) for f in found], pa.int64()),
                                              pa.array(weights, pa.float64())], ["doc_id", "n_features", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = (docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_features long, log_weight double")
               .withColumn("sort_key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint())
    if share is None:  # texts without n-grams say nothing about where good ones end
        examples = _id_table(docs.sparkSession, held_out or good)
        least = weighed.where("n_features > 0").join(examples, "doc_id").agg(F.percentile_approx("log_weight", F.lit(1 - keep_good), F.lit(10_000))).first()[0]
        share = 1.0 if least is None else weighed.agg(F.avg((F.col("log_weight") >= least).cast("double"))).first()[0] or 0.0
    return keep_largest(weighed, "sort_key", share)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **parameters) -> DataFrame:
    """The documents that the draw keeps."""
    dropped = select_by_quality(docs, labels, **parameters).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def quality_selection_job(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight and decision for every document."""
    return select_by_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
