"""Arrival-order uniqueness: keep the sole earliest row of each key group.

A unique or primary key admits, for each key value, the row that arrived first;
every later row with that value is refused, and rows tied for first place are
all refused because neither came first.  The obvious plan, a window partitioned
by the key, sends a whole key group to one task, and one key (a shared tax
number, a replayed id) can hold a large share of a batch.  This operator uses
only skew-safe steps instead:

1. count rows per (key, arrival): a hash aggregate with a map-side phase, whose
   shuffle spreads a hot key over its distinct arrival values;
2. per key, the earliest (arrival, count) pair: another partial aggregate over
   that much smaller result; a count of one means a sole earliest row;
3. one equi-join on (key, arrival) flags the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVAL = "_arrival"


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def sole_earliest(rows: DataFrame, key: dict[str, Column], order: list[Column] | None) -> DataFrame:
    """Key values whose group has a sole earliest row, with that row's arrival.

    Returns the key columns (named as in ``key``) and, when ``order`` is given,
    ``_arrival`` (a struct of the order values).  With ``order`` None the rows
    have no order, so only groups holding exactly one row qualify.
    """
    knames = list(key)
    cols = [expr.alias(name) for name, expr in key.items()]
    if order is None:
        keyed = rows.select(*cols).where(_all_not_null(knames))
        return keyed.groupBy(*knames).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")
    keyed = rows.select(*cols, F.struct(*order).alias(ARRIVAL)).where(_all_not_null(knames))
    per_arrival = keyed.groupBy(*knames, ARRIVAL).agg(F.count(F.lit(1)).alias("_n"))
    first = per_arrival.groupBy(*knames).agg(F.min(F.struct(ARRIVAL, "_n")).alias("_first"))
    return first.where(F.col("_first._n") == 1).select(*knames, F.col(f"_first.{ARRIVAL}").alias(ARRIVAL))


def mark_sole_earliest(rows: DataFrame, key: dict[str, Column], order: list[Column] | None,
                       flag: str, pool: DataFrame | None = None) -> DataFrame:
    """Add boolean column ``flag``: true when the row is the sole earliest of its key group.

    ``key`` maps temporary names to key expressions (collated text allowed);
    ``order`` is the arrival order, ascending.  Key groups are formed over
    ``pool`` (default: ``rows`` itself), which may hold rows that arrived
    before ``rows``, such as rows already stored.  Rows with a null key part
    always pass: a null is never a duplicate.
    """
    knames = list(key)
    winners = sole_earliest(rows if pool is None else pool, key, order).withColumn(flag, F.lit(True))
    on = knames if order is None else knames + [ARRIVAL]
    keyed = rows.withColumns(key)
    if order is not None:
        keyed = keyed.withColumn(ARRIVAL, F.struct(*order))
    out = keyed.join(winners, on, "left")
    out = out.withColumn(flag, F.coalesce(F.col(flag), ~_all_not_null(knames)))
    return out.drop(*on)
