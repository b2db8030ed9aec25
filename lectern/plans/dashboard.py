"""The management dashboard, and monthly totals that grow with what is appended."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import month_start, passed
from lectern.plans.progress import half_years
from lectern.session import new_workspace
from lectern.sources import read_raw, table_path, write_table

COUNTS = ("n_admitted", "n_students", "n_graded", "n_passed")
AMOUNTS = ("billed", "received")


def _tuition_by_course(admissions: DataFrame, contracts: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """(course_id, term, billed, received): each installment in the course its student was last admitted to by the end of that half-year."""
    paid = payments.distinct().groupBy("installment_id").agg(F.sum("amount_paid").alias("received"))
    # One row per contract and half-year before anything is joined by student.
    bills = (installments.distinct().join(paid, "installment_id", "left")
             .groupBy("contract_id", half_years(F.col("period")).alias("term")).agg(F.sum("amount").alias("billed"), F.sum("received").alias("received")))
    accounts = (bills.join(contracts.select("contract_id", "student_id").distinct(), "contract_id")
                .groupBy("student_id", "term").agg(F.sum("billed").alias("billed"), F.sum("received").alias("received")))
    moves = admissions.select("student_id", half_years(F.col("starts_on")).alias("since"), F.struct("starts_on", "admission_id", "course_id").alias("move"))
    return (accounts.join(moves, "student_id").where("since <= term").groupBy("student_id", "term")
            .agg(F.max("move").alias("move"), F.first("billed").alias("billed"), F.first("received").alias("received"))
            .groupBy("move.course_id", "term").agg(F.sum("billed").alias("billed"), F.sum("received").alias("received")))


def course_dashboard(courses: DataFrame, subjects: DataFrame, admissions: DataFrame, enrollments: DataFrame, grades: DataFrame,
                     contracts: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Per course and half-year: students admitted, students taught, results, tuition billed and received.

    A course has a row for each half-year with an admission, an enrollment or an installment.
    A pair of student and subject counts in every half-year in which it was enrolled.
    Payments count in the half-year of the installment they pay.  Repeated rows count once.
    """
    admitted = (admissions.select("course_id", half_years(F.col("starts_on")).alias("term"), "student_id").distinct()
                .groupBy("course_id", "term").agg(F.count("student_id").alias("n_admitted")))

    results = grades.groupBy("student_id", "subject_id").agg(F.max(passed().cast("int")).alias("passed"))
    taken = (enrollments.select("student_id", "subject_id", half_years(F.col("enrolled_on")).alias("term")).distinct()
             .join(subjects.select("subject_id", "course_id").distinct(), "subject_id"))
    taught = (taken.join(results, ["student_id", "subject_id"], "left")
              .groupBy("course_id", "term", "student_id").agg(F.count("passed").alias("n_graded"), F.sum("passed").alias("n_passed"))
              .groupBy("course_id", "term").agg(F.count("student_id").alias("n_students"), F.sum("n_graded").alias("n_graded"), F.sum("n_passed").alias("n_passed")))

    parts = (admitted, taught, _tuition_by_course(admissions, contracts, installments, payments))
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("term is not null")
    filled = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS] + [
        F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in AMOUNTS]
    return (facts.groupBy("course_id", "term").agg(*filled).join(courses.select("course_id", "course_name").distinct(), "course_id")
            .select("course_id", "course_name", F.floor(F.col("term") / 2).cast("int").alias("year"), (F.col("term") % 2 + 1).cast("int").alias("half"),
                    *COUNTS, *AMOUNTS))


def course_dashboard_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the dashboard table to ``store_root`` (by default a fresh folder) and return it as stored."""
    tables = {t: read_raw(spark, root, t) for t in ("courses", "subjects", "enrollments", "grades", "contracts", "installments", "payments")}
    rows = course_dashboard(**tables, admissions=spark.read.parquet(table_path(root, "admissions")))
    return spark.read.parquet(write_table(rows, store_root or new_workspace(spark, "dashboard"), "course_dashboard"))


def _monthly(rows: DataFrame, day: str, amount: str, total: str, count: str) -> DataFrame:
    return (rows.distinct().where(F.col(day).isNotNull()).groupBy(month_start(F.col(day)).alias("month"))
            .agg(F.count("*").alias(count), F.sum(amount).cast("decimal(20,2)").alias(total)))


def _summed(totals: DataFrame) -> DataFrame:
    def sum_of(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return totals.groupBy("month").agg(sum_of("n_installments", "long"), sum_of("billed", "decimal(20,2)"),
                                       sum_of("n_payments", "long"), sum_of("received", "decimal(20,2)"))


def add_to_monthly_totals(totals_path: str, batch: str, installments: DataFrame, payments: DataFrame) -> None:
    """Bring stored monthly totals up to date from appended installments and payments alone.

    Each batch adds a row per month that it touches, in a folder named for the batch; nothing
    stored before is read.  Adding a batch again, after a failure or by mistake, replaces
    its own rows only, so it never counts twice.  The rows must be new to the store, as
    those that ``append_batch`` accepts are; repeats within a batch count once.
    """
    touched = _monthly(installments, "period", "amount", "billed", "n_installments").unionByName(
        _monthly(payments, "paid_on", "amount_paid", "received", "n_payments"), allowMissingColumns=True)
    _summed(touched).coalesce(1).write.mode("overwrite").parquet(f"{totals_path}/batch={batch}")


def monthly_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Per month: installments and tuition billed for it, payments and tuition received in it."""
    return _summed(spark.read.parquet(totals_path))
