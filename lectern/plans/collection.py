"""Collecting tuition: monthly installments, their status, reminders and doubly billed days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions import ci_equals
from lectern.operators.dense_ids import assign_dense_ids
from lectern.session import new_workspace
from lectern.sources import SPECS, read_raw, read_stored, write_table
from lectern.sources.schema import OVERDUE, PAID, PENDING

DEFAULT_AS_OF = "2026-01-01"


def _paid_by(payments: DataFrame, as_of: str) -> DataFrame:
    """(installment_id, paid): distinct payments made no later than ``as_of``."""
    return (payments.distinct().where(F.col("paid_on") <= F.lit(as_of).cast("date"))
            .groupBy("installment_id").agg(F.sum("amount_paid").alias("paid")))


def dunning_candidates(installments: DataFrame, contracts: DataFrame, students: DataFrame, payments: DataFrame,
                       as_of: str = DEFAULT_AS_OF, grace_days: int = 30) -> DataFrame:
    """Students with unpaid installments more than ``grace_days`` past due, and what they owe on them."""
    late = (installments.distinct().where(F.col("due_on") < F.date_sub(F.lit(as_of).cast("date"), grace_days))
            .where(ci_equals("status", PENDING) | ci_equals("status", OVERDUE)))
    owed = F.col("amount") - F.coalesce(F.col("paid"), F.lit(0))
    who = students.select("student_id", "student_no").distinct()
    return (late.join(_paid_by(payments, as_of), "installment_id", "left").withColumn("owed", owed).where("owed > 0")
            .join(contracts.select("contract_id", "student_id").distinct(), "contract_id").join(who, "student_id")
            .groupBy("student_id", "student_no")
            .agg(F.count("*").alias("n_installments"), F.min("due_on").alias("oldest_due_on"),
                 F.sum("owed").cast("decimal(21,2)").alias("amount_due")))


def contract_overlap_days(contracts: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per student, the days up to ``as_of`` that two or more of their contracts cover.

    Starts and ends are summed per student and day before they are put in order, so
    a student's window holds days, however many contracts there are.
    """
    day = F.lit(as_of).cast("date")
    spans = (contracts.select("student_id", "starts_on", F.least(F.coalesce("ends_on", day), day).alias("ends_on"))
             .where(F.col("starts_on") <= F.col("ends_on")))
    changes = (spans.select("student_id", F.explode(F.array(
                   F.struct(F.col("starts_on").alias("day"), F.lit(1).alias("change")),
                   F.struct(F.date_add("ends_on", 1).alias("day"), F.lit(-1).alias("change")))).alias("c"))
               .groupBy("student_id", F.col("c.day").alias("day")).agg(F.sum("c.change").alias("change")))
    line = Window.partitionBy("student_id").orderBy("day")
    doubled = (changes.select("student_id", F.datediff(F.lead("day").over(line), "day").alias("days"),
                              F.sum("change").over(line).alias("open"))
               .where("open >= 2").groupBy("student_id").agg(F.sum("days").alias("days")))
    return (contracts.select("student_id").distinct().join(doubled, "student_id", "left")
            .select("student_id", F.coalesce("days", F.lit(0)).cast("bigint").alias("overlap_days")))


def refresh_installment_status(installments: DataFrame, payments: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Installments with their status worked out from payments and due date; one without an amount keeps its own."""
    status = (F.when(F.col("amount").isNull(), F.col("status"))
              .when(F.coalesce(F.col("paid"), F.lit(0)) >= F.col("amount"), F.lit(PAID))
              .when(F.col("due_on") < F.lit(as_of).cast("date"), F.lit(OVERDUE)).otherwise(F.lit(PENDING)))
    return (installments.distinct().join(_paid_by(payments, as_of), "installment_id", "left")
            .withColumn("status", status).select(*SPECS["installments"].column_names))


def issue_monthly_installments(contracts: DataFrame, students: DataFrame, installments: DataFrame,
                               period: str = DEFAULT_AS_OF) -> DataFrame:
    """One pending installment for every contract in force on ``period`` that has none for it yet.

    Ids continue from the largest one, in the order of contract_id.
    """
    day = F.lit(period).cast("date")
    billed = installments.where(F.col("period") == day).select("contract_id")
    due = (contracts.where((F.col("starts_on") <= day) & (F.col("ends_on").isNull() | (F.col("ends_on") >= day)))
           .where(F.col("monthly_fee").isNotNull())
           .join(students.select("student_id"), "student_id", "left_semi").join(billed, "contract_id", "left_anti")
           .select("contract_id", day.alias("period"), F.date_add(F.trunc(day, "month"), 9).alias("due_on"),
                   F.col("monthly_fee").alias("amount"), F.lit(PENDING).alias("status")))
    largest = installments.agg(F.max("installment_id")).first()[0] or 0
    return (assign_dense_ids(due, [F.col("contract_id")], largest + 1, "installment_id")
            .select(*SPECS["installments"].column_names))


def dunning_candidates_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return dunning_candidates(*[read_raw(spark, root, t) for t in ("installments", "contracts", "students", "payments")], as_of)


def contract_overlap_days_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return contract_overlap_days(read_raw(spark, root, "contracts"), as_of)


def refresh_installment_status_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                   store_root: str | None = None) -> DataFrame:
    """Write the refreshed installments to ``store_root`` (by default a fresh folder) and return them as stored."""
    store = store_root or new_workspace(spark, "refresh-status")
    fresh = refresh_installment_status(read_raw(spark, root, "installments"), read_raw(spark, root, "payments"), as_of)
    # The stored table may be the one being read, so the new rows are complete before it is replaced.
    write_table(fresh.checkpoint(), store, "installments")
    return read_stored(spark, store, "installments")


def issue_monthly_installments_job(spark: SparkSession, root: str, period: str = DEFAULT_AS_OF,
                                   store_root: str | None = None) -> DataFrame:
    """Append a period's new installments to those in ``store_root`` and return the new ones.

    By default the store is a fresh folder that starts with the installments of ``root``.
    """
    store = store_root or new_workspace(spark, "issue-installments")
    if store_root is None:
        write_table(read_raw(spark, root, "installments"), store, "installments")
    new = issue_monthly_installments(read_raw(spark, root, "contracts"), read_raw(spark, root, "students"),
                                     read_stored(spark, store, "installments"), period).checkpoint()
    write_table(new, store, "installments", mode="append")
    return new
