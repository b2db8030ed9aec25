"""Overlapping date ranges within a group, found without comparing all pairs.

Two closed ranges overlap exactly when the later-starting one starts on a day
the other still covers.  So each range is probed once, in the month it starts,
against the ranges active in that month.  A range's months are covered by aligned
blocks of 1, 2, 4, ... months, at most two of each size, so even a range of
centuries makes a few rows.  A probe looks into the block of each size that holds
its month.  The join key (group, size, block) spreads a very large group over many
partitions, and the candidates are essentially the overlapping pairs themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def _covering_blocks(first: Column, last: Column, sizes: int) -> Column:
    """(size, block) of the aligned blocks of 2^size months that cover the months first..last."""
    def of_size(size: Column) -> Column:
        step = F.pow(F.lit(2), size)
        start, end = F.ceil(first / step).cast("int"), F.floor((last + 1) / step).cast("int")
        left = F.when((start < end) & (start % 2 == 1), F.struct(size.alias("size"), start.alias("block")))
        right = F.when((start < end) & (end % 2 == 1), F.struct(size.alias("size"), (end - 1).alias("block")))
        return F.array(left, right)

    return F.array_distinct(F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(sizes)), of_size))))


def overlapping_pairs(df: DataFrame, group: str, item: str, start: str, end: str) -> DataFrame:
    """Pairs of items of one group whose [start, end] ranges share a day.

    ``end`` null means the range never ends.  Ranges must not be reversed
    (filter those out first).  Returns ``group, item_a, item_b`` with
    ``item_a < item_b``, one row per overlapping pair.
    """
    rows = df.select(F.col(group).alias("g"), F.col(item).alias("i"), F.col(start).alias("s"),
                     F.col(end).alias("e"))
    # Nothing starts after the latest start, so open or long ranges can be cut
    # there without losing an overlap; this bounds the months a range spans.
    horizon = rows.agg(F.max("s")).first()[0]
    if horizon is None:
        return df.sparkSession.createDataFrame(
            [], f"{group} {df.schema[group].dataType.simpleString()}, item_a {df.schema[item].dataType.simpleString()}, "
                f"item_b {df.schema[item].dataType.simpleString()}")
    h = F.lit(horizon).cast("date")
    eff_end = F.least(F.coalesce(F.col("e"), h), h)
    active = (rows.withColumn("ee", eff_end)
              .where(F.col("ee") >= F.col("s"))
              .withColumns({"first": _month("s"), "last": _month("ee")}))
    longest = active.agg(F.max(F.col("last") - F.col("first"))).first()[0] or 0
    sizes = (longest + 1).bit_length()
    active = (active.withColumn("m", F.explode(_covering_blocks(F.col("first"), F.col("last"), sizes)))
              .select("g", "m", F.col("i").alias("ia"), F.col("s").alias("sa"), F.col("ee").alias("ea")))
    holders = F.transform(F.sequence(F.lit(0), F.lit(sizes)), lambda size: F.struct(
        size.alias("size"), F.floor(_month("s") / F.pow(F.lit(2), size)).cast("int").alias("block")))
    probes = rows.where("s is not null").select("g", F.explode(holders).alias("m"), F.col("i").alias("ib"), F.col("s").alias("sb"))
    earlier = (F.col("sa") < F.col("sb")) | ((F.col("sa") == F.col("sb")) & (F.col("ia") < F.col("ib")))
    pairs = (active.join(probes, ["g", "m"])
             .where(earlier & (F.col("sb") <= F.col("ea"))))
    return pairs.select(F.col("g").alias(group),
                        F.least("ia", "ib").alias("item_a"),
                        F.greatest("ia", "ib").alias("item_b"))
