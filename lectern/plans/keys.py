"""Surrogate keys and defaults for incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.dense_ids import assign_dense_ids
from lectern.plans.loading import apply_defaults
from lectern.sources import SPECS, read_raw

# Arrival order of payments: load time first, then every column, so the order is total.
PAYMENT_ARRIVAL = ("created_at", "payment_id", "installment_id", "paid_on", "amount_paid", "method")


def number_payments(payments: DataFrame, start: int = 1) -> DataFrame:
    """Distinct payments rows with gap-free ``new_id`` from ``start`` in arrival order."""
    order = [F.col(c).asc_nulls_first() for c in PAYMENT_ARRIVAL]
    numbered = assign_dense_ids(payments.distinct(), order, start, "new_id")
    return numbered.select("new_id", *SPECS["payments"].column_names)


def fill_defaults(batch: DataFrame, table: str, load_time=None) -> DataFrame:
    """A batch with its omitted columns set to their declared defaults (nulls stay null)."""
    return apply_defaults(batch, SPECS[table], load_time)


def assign_dense_ids_job(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    return number_payments(read_raw(spark, root, "payments"), start)
