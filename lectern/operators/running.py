"""Running totals and latest values per key, however many rows one key holds.

A window partitioned by the key would send all rows of a key to one task.  Instead
the rows are sorted by key and order over all tasks, which cuts a large key into
several parts.  Totals run inside each part, and what earlier parts of the same key
add up to is carried in from a table with one row for each such cut at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(df: DataFrame, key: str, order: list[str], sums: dict[str, Column] | None = None,
            latest: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with columns that sum up, or take the largest value of, each row and those before it.

    ``order`` must be total within a key.  Null values are skipped.
    """
    sums, latest = sums or {}, latest or {}
    values = {f"_{n}": c for n, c in (sums | latest).items()}
    rows = (df.withColumns(values).orderBy(key, *order).withColumn("_part", F.spark_partition_id()).checkpoint())
    combine = {n: F.sum for n in sums} | {n: F.max for n in latest}

    parts = rows.groupBy(key, "_part").agg(*[f(f"_{n}").alias(f"_{n}") for n, f in combine.items()])
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.select(key, "_part", F.count("*").over(before).alias("_earlier"), *[f(f"_{n}").over(before).alias(f"_{n}_before") for n, f in combine.items()])
               .where("_earlier > 0").drop("_earlier"))
    so_far = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # At most one key goes on from one sorted part to the next, so this table is as short as the list of parts.
    rows = rows.join(F.broadcast(carried), [key, "_part"], "left")
    for name, f in combine.items():
        here, earlier = f(f"_{name}").over(so_far), F.col(f"_{name}_before")
        rows = rows.withColumn(name, F.greatest(here, earlier) if f is F.max else F.coalesce(here + earlier, here, earlier))
    return rows.select(*df.columns, *combine)
