"""Alerts for installments still unpaid shortly after their due date, as payments stream in.

Every stored installment waits in streaming state with a timer for its alert time.
Payments add to what has been paid for it.  The stream's clock is the latest load time
read so far; as it passes an alert time, the timer raises the alert if money is missing.
Payments count by their own load time, so the alerts don't depend on how the stream
is cut into micro-batches.

State is kept for blocks of neighbouring installments, each with a timer for its next alert
time.  Every call to the state waits for an answer, so a micro-batch makes a few per block,
however many installments and days the block holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from lectern.sources import SPECS
from lectern.streaming.admissions import BATCH, write_micro_batch
from lectern.streaming.payments import state_on_disk

GRACE_DAYS = 3
_BLOCK_BITS = 14
_COLUMNS = ["installment_id", "contract_id", "due_day", "alert_at", "cents"]
_ALERT = ", ".join(f"{c} long" for c in _COLUMNS)
SCHEMA = "installment_id long, contract_id long, due_on date, alert_at timestamp, missing decimal(21,2)"


class WaitingInstallments(StatefulProcessor):
    """Installments of one block that haven't come to their alert time: one row of numbers each."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._rows = handle.getValueState("rows", "packed binary")

    def _waiting(self) -> np.ndarray:
        kept = self._rows.get()
        return np.frombuffer(kept[0] if kept else b"", np.int64).reshape(-1, len(_COLUMNS)).copy()

    def _keep(self, rows: np.ndarray) -> None:
        if len(rows):
            self._rows.update((rows.tobytes(),))
        else:
            self._rows.clear()

    def _wait_for_next(self, rows: np.ndarray) -> None:
        if len(rows):
            self._handle.registerTimer(int(rows[:, 3].min()) // 1000)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        rows = np.concatenate([self._waiting(), initialState[_COLUMNS].to_numpy(np.int64)])
        self._keep(rows)
        self._wait_for_next(rows)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        waiting = self._waiting()
        order = np.argsort(waiting[:, 0])
        for payments in rows:
            if not len(waiting):
                continue
            ids, loaded, cents = (payments[c].to_numpy(np.int64) for c in ("installment_id", "loaded_at", "cents"))
            place = order[np.minimum(np.searchsorted(waiting[order, 0], ids), len(waiting) - 1)]
            counts = (waiting[place, 0] == ids) & (loaded < waiting[place, 3])
            np.subtract.at(waiting[:, 4], place[counts], cents[counts])
        self._keep(waiting)
        yield pd.DataFrame(columns=_COLUMNS, dtype="int64")

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        waiting = self._waiting()
        due = waiting[:, 3] // 1000 <= timerValues.getCurrentWatermarkInMs()
        self._keep(waiting[~due])
        self._wait_for_next(waiting[~due])
        yield pd.DataFrame(waiting[due & (waiting[:, 4] > 0)], columns=_COLUMNS)

    def close(self) -> None:
        pass


def overdue_alerts(payments: DataFrame, installments: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """A stream of alerts: installment_id, contract_id, due_on, alert_at and missing.

    ``payments`` is a stream in the order of created_at; ``installments`` are those stored when
    it first starts.  An alert is due at 00:00 UTC, ``grace_days`` after due_on.  Exact repeats
    count once, a null amount_paid adds nothing, and installments without an amount raise none.
    """
    def block() -> Column:
        return F.shiftright("installment_id", _BLOCK_BITS)

    def cents(c: str) -> Column:
        return (F.col(c) * 100).cast("long").alias("cents")

    cols = SPECS["payments"].column_names
    paid = (payments.select(*cols).withWatermark("created_at", "0 seconds").dropDuplicates(cols)
            .where("amount_paid is not null and installment_id is not null")
            .select(block().alias("block"), "installment_id", F.unix_micros("created_at").alias("loaded_at"), cents("amount_paid"), "created_at"))
    day = F.unix_date("due_on").cast("long")
    waiting = (installments.distinct().where("amount is not null and installment_id is not null and due_on is not null")
               .select(block().alias("block"), "installment_id", F.coalesce("contract_id", F.lit(-1)).alias("contract_id"), day.alias("due_day"),
                       ((day + grace_days) * 86_400_000_000).alias("alert_at"), cents("amount")))
    alerts = paid.groupBy("block").transformWithStateInPandas(WaitingInstallments(), _ALERT, "Append", "EventTime", waiting.groupBy("block"))
    return alerts.select("installment_id", F.nullif("contract_id", F.lit(-1)).alias("contract_id"), F.date_from_unix_date(F.col("due_day").cast("int")).alias("due_on"),
                         F.timestamp_micros("alert_at").alias("alert_at"), (F.col("cents").cast("decimal(21,0)") / 100).cast("decimal(21,2)").alias("missing"))


def write_alerts(alerts: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing alerts under ``path``; each is written once, also after a restart from the checkpoint."""
    writer = (alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_micro_batch(batch, path, batch_id)))
    with state_on_disk(alerts.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(f"{SCHEMA}, {BATCH} long").parquet(path).drop(BATCH)
