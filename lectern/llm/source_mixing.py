"""Mixing sources to target weights by Sainte-Laguë apportionment.

A mix is made of blocks of equally many words.  The blocks are divided among the
sources by highest quotients (target divided by 1, 3, 5, ...), and each source's
blocks among its shards in the same way.  Every shard lays its documents end to
end in a seeded order and gives its quota from the start, going round again
where the quota is larger than the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.words import WORD, read_table

BLOCK_WORDS = 16
SHARD_WORDS, SHARD_ROWS = 500_000, 2_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(claims: DataFrame, group: list[str], claim: str, seats: str, order: str) -> DataFrame:
    """Divide ``seats`` among the rows of each group in proportion to ``claim``, by Sainte-Laguë.

    Adds ``quota``.  With n rows, q seats and row i's exact share s, its quota lies
    between the roundings of s * (1 - n / q) and s * (1 + n / q), so only the
    quotients between those two are ranked: about five per row, however many
    seats there are.  Equal quotients go to the row that is first in ``order``.
    """
    whole = Window.partitionBy(*group)
    share = claims.withColumn("_rows", F.count("*").over(whole)).withColumn("_claims", F.sum(claim).over(whole))
    share = share.withColumn("_share", F.when(F.col("_claims") > 0, F.col(seats) * F.col(claim) / F.col("_claims"))
                             .otherwise(F.lit(0.0)))
    slack = F.when(F.col(seats) > 0, F.col("_rows") / F.col(seats)).otherwise(F.lit(0.0))
    share = (share.withColumn("_low", F.greatest(F.lit(0), F.floor(F.col("_share") * (1 - slack) - 0.5)).cast("long"))
             .withColumn("_high", (F.ceil(F.col("_share") * (1 + slack) + 0.5)).cast("long")))
    share = share.withColumn("_left", F.col(seats) - F.sum("_low").over(whole))
    # An unclaimed row has no quotient and gets no seat.
    rivals = (share.where(F.col(claim) > 0)
              .select(*group, order, "_left", claim, F.explode(F.sequence("_low", "_high")).alias("_seat")))
    ranked = rivals.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc(F.col(claim) / (2 * F.col("_seat") + 1)), order, "_seat")))
    won = (ranked.where(F.col("_rank") <= F.col("_left")).groupBy(*group, order)
           .agg(F.count("*").alias("_won")))
    same = F.lit(True)
    won = won.select(*[F.col(c).alias(f"_w_{c}") for c in [*group, order]], "_won")
    for c in [*group, order]:
        same = same & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    return (share.join(won, same, "left")
            .withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0)))
            .drop(*[c for c in [*share.columns, *won.columns] if c.startswith("_")]))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Each source's target, from its ``weight`` and ``source_size``.

    The targets share the total size by weight.  A target stops at
    ``max_repeats`` times its source's size, and the rest shares the excess by
    weight.  Sources reach their limit in the order of limit / weight, so one
    running sum in that order finds all that do.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * max_repeats
    ranked = (sources.withColumn("_limits", F.coalesce(F.sum(limit).over(before), F.lit(0)))
              .withColumn("_weights", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0)))
              .withColumn("_total", F.sum("source_size").over(everything))
              .withColumn("_rate", (F.col("_total") - F.col("_limits")) / F.col("_weights"))
              .withColumn("_full", F.col("weight") * F.col("_rate") >= limit))
    # The first source below its limit, in that order, fixes the rate for the rest.
    first = F.min(F.when(~F.col("_full"), F.struct((F.col("source_size") / F.col("weight")).alias("r"), "rank",
                                                   F.col("_rate").alias("rate")))).over(everything)
    return (ranked.withColumn("_first", first)
            .withColumn("target", F.when(F.col("_full"), limit.cast("double"))
                        .otherwise(F.col("weight") * F.col("_first.rate")))
            .drop("_limits", "_weights", "_total", "_rate", "_full", "_first"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, shard_rows: int = SHARD_ROWS,
                seed: int = 17) -> DataFrame:
    """How many words of each document go into a mix of the same total size.

    Sources, in code-point order with null last, weigh ``weights``, over and over.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (the source's, in words) and ``taken`` (words the
    mix takes, repeats counted; at most ``max_repeats`` times the size).  A source's
    taken words differ from its target by less than a block, plus a block for each
    shard that gives all it may.  The same input gives the same mix.

    A null or empty text has size 0 and gives nothing; an empty table gives an empty
    result.  Repeated rows count as separate documents.  Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sources = (sources.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
               .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]),
                                                  (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("shards", F.ceil(F.greatest(F.col("source_size") / shard_words,
                                                       F.col("source_rows") / shard_rows, F.lit(1)))))
    sources = source_targets(sources, max_repeats).withColumn("mix", F.lit(0))
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy("mix")) / block_words).cast("long"))
    sources = (apportion(sources, ["mix"], "target", "blocks", "rank")
               .select(F.col("source").alias("of"), "source_size", "target", "shards", F.col("quota").alias("source_blocks"))
               .checkpoint())

    dealt = (sized.join(sources, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")))
             .select("doc_id", "source", "size", "source_size", "target", "source_blocks", "shard"))
    shards = dealt.groupBy("source", "source_blocks", "shard").agg(F.sum("size").alias("shard_size"))
    shards = (apportion(shards, ["source"], "shard_size", "source_blocks", "shard")
              .withColumn("words", F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats))
              .select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size", "words"))
    line = (Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = dealt.withColumn("start", F.sum("size").over(line) - F.col("size"))
    rounds = F.when(F.col("shard_size") > 0, F.expr("words div shard_size")).otherwise(F.lit(0))
    rest = F.when(F.col("shard_size") > 0, F.col("words") % F.col("shard_size")).otherwise(F.lit(0))
    return (laid.join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))
            .withColumn("taken", (rounds * F.col("size")
                                  + F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def write_out_mix(docs: DataFrame, **parameters) -> DataFrame:
    """The mix itself: each document as often as it is taken, always whole.

    Adds ``repeat`` (1 for a document's first appearance), or ``repeat_`` where the documents
    have a column of that name.  Where a shard's quota ends inside a document, that document
    appears once more if at least half of it is taken.
    """
    times = F.floor((2 * F.col("taken") + F.col("size")) / (2 * F.col("size"))).cast("int")
    taken = (mix_sources(docs, **parameters).where("taken > 0")
             .select(F.col("doc_id").alias("_id"), times.alias("_times")).where("_times > 0").dropDuplicates(["_id"]))
    repeat = "repeat_" if "repeat" in docs.columns else "repeat"
    return (docs.join(taken, docs["doc_id"] == taken["_id"])
            .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["_times"])).alias(repeat)))


def source_mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that an even mix, with weights 1, 2 and 3 by turns, takes from every document."""
    return mix_sources(read_table(spark, root, "documents")).drop("source")
