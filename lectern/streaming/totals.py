"""Running daily totals of payments received, kept up to date over the payments stream.

A stateful Structured Streaming aggregation.  Exact repeats are dropped by
de-duplication state that covers the whole stream, because a replay may arrive
months after its original, and so may a payment that was never seen: neither may
be told from the other by its load time.  That state keeps an entry per distinct
payment; the recommended session settings hold it on the executors' disks.  The
totals are grouped by payment day, so a late payment counts in its own day, and
restarting from the checkpoint neither loses nor double-counts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.sources import SPECS, path_exists

BATCH = "_batch"


def daily_payment_totals(stream: DataFrame) -> DataFrame:
    """Streaming (paid_on, n_payments, total_paid) over distinct payment rows."""
    cols = SPECS["payments"].column_names
    return (stream.select(*cols).dropDuplicates(cols).where(F.col("paid_on").isNotNull())
            .groupBy("paid_on")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.coalesce(F.sum("amount_paid"), F.lit(0).cast("decimal(20,2)"))
                 .cast("decimal(20,2)").alias("total_paid")))


def write_daily_totals(totals: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the whole totals table after every micro-batch, in turn to one of two places.

    While one is replaced the other holds the totals before, so a reader always finds
    a complete table (``read_daily_totals``).
    """
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/_turn={batch_id % 2}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(replace)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals after the latest finished micro-batch."""
    tables = spark.read.parquet(*[p for turn in (0, 1) if path_exists(spark, p := f"{path}/_turn={turn}")])
    return tables.where(F.col(BATCH) == tables.agg(F.max(BATCH)).first()[0]).drop(BATCH)
