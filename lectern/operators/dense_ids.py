"""Gap-free surrogate keys in arrival order, without funnelling rows through one task.

A global ``row_number()`` puts every row in a single partition, and
``monotonically_increasing_id()`` alone leaves gaps.  Instead:

1. sort by the arrival order (a range-partitioned, parallel sort);
2. tag each row with ``monotonically_increasing_id()``, whose high bits are the
   partition index and low bits the position inside that sorted partition, and
   checkpoint that result so the layout is fixed even if executors are lost;
3. count rows per partition (one tiny row per partition), take running totals
   over that tiny table, and broadcast it back - its size is bounded by the
   number of partitions, not by the data;
4. id = start + rows in earlier partitions + position in the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record number in the lower 33 bits


def assign_dense_ids(df: DataFrame, order: list[Column], start: int = 1, id_col: str = "new_id") -> DataFrame:
    """``df`` with ``id_col`` = start, start+1, ... following ``order`` (which must be total)."""
    tagged = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_mid", _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.lit(start).cast("bigint") + F.coalesce(F.col("_before"), F.lit(0)) + pos)
            .drop("_mid", "_part", "_before"))
