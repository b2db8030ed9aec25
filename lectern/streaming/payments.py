"""Payments validated as they arrive, against keyed state instead of stored tables.

A payment needs a stored installment, and of several payments with one id only the
sole earliest counts.  Both facts are kept as streaming state: installment ids, which
arrive as a stream of their own, and payment ids seen so far.  A micro-batch reads
and updates the state of the ids it names, so its cost doesn't grow with the store,
and installments stored later are known from the next micro-batch on.

State is kept for blocks of neighbouring ids, packed into one array each, so that
executors handle a block at a time rather than a row.  Every call to the state waits for
an answer, so a block is large and is read and written once in a micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from lectern.plans.loading import RULE, accepted_rows, rejected_rows, row_rules_broken
from lectern.sources import SPECS, table_path
from lectern.streaming.admissions import write_micro_batch

_BLOCK_BITS = 15
_PASSED = "row string, rule string, installment_id long, payment_id long, arrived long"
_COLUMNS = [c.split()[0] for c in _PASSED.split(", ")]
#: Keeps microseconds while a row travels through the state as text.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class _IdBlock(StatefulProcessor):
    """The ids seen so far in one block."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._ids = handle.getValueState("ids", "packed binary")

    def seen(self) -> np.ndarray:
        kept = self._ids.get()
        return np.frombuffer(kept[0] if kept else b"", np.int64)

    def add(self, seen: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Store ``ids`` beside those ``seen`` before; returns both."""
        if not len(ids):
            return seen
        every = np.union1d(seen, ids).astype(np.int64)
        if len(every) > len(seen):
            self._ids.update((every.tobytes(),))
        return every

    def close(self) -> None:
        pass


class KnownInstallments(_IdBlock):
    """Marks payments whose installment isn't stored; rows without a payment announce an installment."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        every = pd.concat(list(rows), ignore_index=True)
        stored = every["row"].isna()
        known = self.add(self.seen(), every.loc[stored, "installment_id"].to_numpy(np.int64))
        payments = every[~stored].copy()
        unknown = payments["rule"].isna() & ~payments["installment_id"].isin(known)
        payments.loc[unknown, "rule"] = "foreign_key:installments"
        yield payments[_COLUMNS]


class FirstPayments(_IdBlock):
    """Marks payments whose id came before, or came twice at the same time."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        every = pd.concat(list(rows), ignore_index=True)
        valid = every[every["rule"].isna()]
        arrivals = valid.groupby("payment_id")["arrived"]
        first = valid["arrived"] == arrivals.transform("min")
        sole = valid.assign(first=first).groupby("payment_id")["first"].transform("sum") == 1
        seen = self.seen()
        accepted = first & sole & ~valid["payment_id"].isin(seen)
        every.loc[valid.index[~accepted], "rule"] = "duplicate:payment_id"
        self.add(seen, valid["payment_id"].to_numpy(np.int64))
        yield every[_COLUMNS]


def check_payments(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """The distinct rows of a payments stream with the first rule each breaks (null when accepted).

    ``installments`` is a stream of stored installments.  Those of a micro-batch count
    for the payments of the same one.
    """
    spec = SPECS["payments"]
    cols = spec.column_names
    rows = (payments.select(*cols).dropDuplicates(cols).withColumn(RULE, row_rules_broken(spec))
            .select(F.to_json(F.struct(*cols), _TIMES).alias("row"), RULE,
                    *[F.coalesce(c, F.lit(-1)).alias(c) for c in ("installment_id", "payment_id")],
                    F.coalesce(F.unix_micros("created_at"), F.lit(-1 << 62)).alias("arrived")))
    none = F.lit(None).cast("string")
    parents = (installments.where("installment_id is not null")
               .select(none.alias("row"), none.alias(RULE), "installment_id", F.lit(-1).cast("long").alias("payment_id"), F.lit(0).cast("long").alias("arrived")))

    def checked(rows: DataFrame, key: str, processor: StatefulProcessor) -> DataFrame:
        blocks = rows.withColumn("block", F.shiftright(key, _BLOCK_BITS)).groupBy("block")
        return blocks.transformWithStateInPandas(processor, _PASSED, "Append", "None")

    known = checked(rows.unionByName(parents), "installment_id", KnownInstallments())
    unique = checked(known, "payment_id", FirstPayments())
    return unique.select(F.from_json("row", spec.raw_schema, _TIMES).alias("row"), RULE).select("row.*", RULE)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which this kind of state needs."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before) if before else spark.conf.unset(_PROVIDER)


def ingest_payments(payments: DataFrame, installments: DataFrame, store_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start storing a stream of payments: accepted rows in the payments table, refused ones in the quarantine.

    The result equals one validated load of all payments.  A micro-batch that is
    delivered again after a restart finds the state as it was and replaces its own rows.
    """
    spec = SPECS["payments"]

    def store(batch: DataFrame, batch_id: int) -> None:
        checked = batch.persist()
        write_micro_batch(accepted_rows(checked, spec), table_path(store_root, "payments"), batch_id)
        write_micro_batch(rejected_rows(checked), table_path(f"{store_root}/_quarantine", "payments"), batch_id)
        checked.unpersist()

    writer = (check_payments(payments, installments).writeStream.outputMode("append").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    with state_on_disk(payments.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()
