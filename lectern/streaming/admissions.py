"""Admission rules applied to contracts and enrollments arriving as a stream.

Each stream is a Structured Streaming query with a ``foreachBatch`` sink; what a
rule needs to know lies in a short table beside the stored ones.  Before the sink, ``dropDuplicates``
over all columns removes exact repeats across the whole stream; that state is
sharded by row across executors and versioned with the checkpoint, so a
repeat is recognised in time proportional to the micro-batch, not to the store.
Every micro-batch then

1. checks its rows against the students that the rule bars: those holding an open
   contract, or those with overdue tuition;
2. writes accepted and refused rows under the micro-batch's id, replacing
   whatever an interrupted attempt of the same batch left there.

Because step 2 overwrites by batch id and step 1 ignores the current batch's
own folder, a micro-batch delivered twice after a restart adds nothing, and the
checkpoint lets the query resume where it stopped.  Rows arriving with equal
arrival time must travel in the same micro-batch (a file source written in
arrival order gives that).
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lectern.plans.admission import ADMITTED, REASON, admit_contracts, refuse_barred, students_barred
from lectern.session import new_workspace
from lectern.sources import SPECS, path_exists, table_path

BATCH = "_batch"


def _earlier(spark: SparkSession, path: str, batch_id: int, columns: list[str]) -> DataFrame | None:
    """Rows written under ``path`` by micro-batches other than ``batch_id``."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) != batch_id).select(*columns)


def write_micro_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write rows under the micro-batch's id, replacing those of an interrupted attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def contract_admission_sink(store_root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler applying the one-open-contract rule against contracts admitted so far."""
    cols = SPECS["contracts"].column_names
    stored_path = table_path(store_root, "contracts")
    refused_path = table_path(f"{store_root}/_quarantine", "contracts")
    # Students holding an admitted open contract, one small table per micro-batch:
    # the rule reads this instead of every stored contract.
    open_path = table_path(store_root, "_open_students")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored_open = _earlier(spark, open_path, batch_id, ["student_id"])
        if stored_open is None:
            stored_open = spark.createDataFrame([], "student_id bigint")
        stored_open = stored_open.withColumn("ends_on", F.lit(None).cast("date"))
        tagged = admit_contracts(batch.select(*cols), stored_open).persist()
        admitted = tagged.where(F.col(ADMITTED))
        write_micro_batch(admitted.select(*cols), stored_path, batch_id)
        write_micro_batch(tagged.where(~F.col(ADMITTED)).select(*cols, REASON), refused_path, batch_id)
        write_micro_batch(admitted.where(F.col("ends_on").isNull() & F.col("student_id").isNotNull())
                     .select("student_id").distinct(), open_path, batch_id)
        tagged.unpersist()

    return handle


def enrollment_admission_sink(store_root: str, contracts: DataFrame, installments: DataFrame,
                              refresh_seconds: float = 3600) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler applying the overdue-tuition rule.

    The students that the rule bars are listed once, when the first micro-batch
    arrives, and listed anew when the list is older than ``refresh_seconds``.
    Micro-batches read that short list instead of the contracts and installments.
    """
    cols = SPECS["enrollments"].column_names
    stored_path = table_path(store_root, "enrollments")
    refused_path = table_path(f"{store_root}/_quarantine", "enrollments")
    listed: dict[str, float | str] = {}

    def barred(spark: SparkSession) -> DataFrame:
        if not listed or time.monotonic() - listed["at"] > refresh_seconds:
            path = new_workspace(spark, "barred-students")
            students_barred(contracts, installments).write.parquet(path)
            listed.update(at=time.monotonic(), path=path)
        return spark.read.parquet(listed["path"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = refuse_barred(batch.select(*cols), barred(batch.sparkSession)).persist()
        write_micro_batch(tagged.where(F.col(ADMITTED)).select(*cols), stored_path, batch_id)
        write_micro_batch(tagged.where(~F.col(ADMITTED)).select(*cols, REASON), refused_path, batch_id)
        tagged.unpersist()

    return handle


def run_stream(source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, table: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query over ``source`` with its checkpoint folder.

    With ``table``, exact repeats of that table's rows are dropped across the
    whole stream (streaming de-duplication state) before the handler sees them.
    """
    if table is not None:
        source = source.dropDuplicates(SPECS[table].column_names)
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_admitted(spark: SparkSession, store_root: str, table: str) -> DataFrame:
    """The rows a stream has stored so far, without the batch-id column."""
    return spark.read.parquet(table_path(store_root, table)).select(*SPECS[table].column_names)
