"""Exact duplicates: a Bloom filter over text hashes finds the rows worth comparing.

The first pass counts, per slot of a fixed-size filter, how many texts hash
there.  Only slot numbers with partial counts are shuffled.  A text repeated
anywhere fills each of its slots at least twice, so a text with a slot that was
filled once is unique: the second pass lets it through where it stands.  Only
the remaining rows, as a hash and an id, are shuffled and grouped exactly.  A
slot shared by two different texts costs some work and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import read_table

#: Slots of the filter.  The broadcast table of repeated slots has at most
#: SLOTS / 64 rows of two longs, 16 MB, however many texts there are.
SLOTS = 1 << 26
PROBES = 2


def _slot(digest: Column, probe: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(probe)), F.lit(SLOTS))


def _repeated_slots(digests: DataFrame) -> DataFrame:
    """(word, bits): the slots that two or more texts fill, 64 to a row."""
    slots = digests.select(F.explode(F.array(*[_slot(F.col("text_sha256"), k) for k in range(PROBES)])).alias("slot"))
    return (slots.groupBy("slot").count().where("count > 1")
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))


def find_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which rows repeat another row's text; the row with the largest key stays.

    Returns one row per input row: the key, ``keep_id`` (key of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.  Texts are compared as
    they are, by their SHA-256; null counts as the empty text.  Of rows with the
    same key and text, all are marked as kept, because a key names one row.  An
    empty table gives an empty result; other columns are ignored.
    """
    digests = docs.select(F.col(key).alias("doc_id"),
                          F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256")).checkpoint()
    repeated = F.broadcast(_repeated_slots(digests))
    probed = digests
    maybe = F.lit(True)
    for k in range(PROBES):
        slot = _slot(F.col("text_sha256"), k)
        probed = (probed.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6))
                  .join(repeated, "word", "left")
                  .withColumn(f"hit{k}", F.coalesce(F.expr("getbit(bits, cast(slot & 63 as int)) = 1"), F.lit(False)))
                  .drop("word", "bits", "slot"))
        maybe = maybe & F.col(f"hit{k}")
    unique = probed.where(~maybe).select("doc_id", F.col("doc_id").alias("keep_id"),
                                         F.lit(1).cast("long").alias("group_size"), "text_sha256")
    suspects = probed.where(maybe).select("doc_id", "text_sha256")
    # Cut off here, so that the join has shuffles of its own and Spark can split a text with very many copies.
    groups = (suspects.groupBy("text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).checkpoint())
    compared = suspects.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return (unique.unionByName(compared)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that repeat another row's text."""
    dropped = find_exact_duplicates(docs, key, text).where(~F.col("kept")).select(F.col("doc_id").alias(key))
    return docs.join(dropped, key, "left_anti")


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_exact_duplicates(read_table(spark, root, "documents"))
