"""Admission rules guarding new contracts and enrollments.

Two rules refuse an insert because of other stored rows:

- one open contract: a new contract is refused while its student holds a
  contract with no end date, counting contracts admitted earlier in the same
  batch (the new contract's own dates do not matter);
- no enrollment while in debt: a new enrollment is refused while the student
  has an installment marked overdue on any of their contracts (pending ones,
  however old, do not block).

The database checks these once per inserted row with a count query.  Here the
counts are computed for all students at once (one aggregate each) and joined
to the batch, and the within-batch order of the contract rule is resolved with
an aggregate per student rather than a per-student window, so a student with
very many rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import ci_equals
from lectern.session import new_workspace
from lectern.sources import read_raw, table_path
from lectern.sources.schema import OVERDUE

OPEN_CONTRACT_MESSAGE = "rule open_contract: a contract of this student has no end date"
OVERDUE_MESSAGE = "rule overdue_tuition: an installment of this student is marked overdue"
REASON = "reason"
ADMITTED = "admitted"

ACCEPTED = "accepted"
REFUSED = "refused"


class AdmissionRefused(Exception):
    """An atomic insert refused because at least one row breaks an admission rule."""

    sqlstate = "45000"

    def __init__(self, message: str, refused_rows: int):
        super().__init__(f"[{self.sqlstate}] {message} ({refused_rows} refused rows)")
        self.refused_rows = refused_rows


def open_contract_counts(students: DataFrame, contracts: DataFrame) -> DataFrame:
    """Open contracts (no end date) per known student, zero when none."""
    ids = students.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    open_c = (contracts.distinct().where(F.col("ends_on").isNull() & F.col("student_id").isNotNull())
              .groupBy("student_id").agg(F.count(F.lit(1)).alias("n_open")))
    return (ids.join(open_c, "student_id", "left")
            .select("student_id", F.coalesce(F.col("n_open"), F.lit(0)).cast("bigint").alias("n_open")))


def overdue_installments_per_student(contracts: DataFrame, installments: DataFrame) -> DataFrame:
    """(student_id, n_overdue) for students with at least one overdue installment on their contracts."""
    owners = (contracts.select("contract_id", "student_id")
              .where(F.col("contract_id").isNotNull() & F.col("student_id").isNotNull()).distinct())
    overdue = installments.distinct().where(F.coalesce(ci_equals("status", OVERDUE), F.lit(False)))
    # A contract id held by two students counts the installment for both, as the
    # rule's join on contract id does.
    return (overdue.join(owners, "contract_id")
            .groupBy("student_id").agg(F.count(F.lit(1)).alias("n_overdue")))


def overdue_counts(students: DataFrame, contracts: DataFrame, installments: DataFrame) -> DataFrame:
    """Overdue installments per known student over all their contracts, zero when none."""
    ids = students.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    return (ids.join(overdue_installments_per_student(contracts, installments), "student_id", "left")
            .select("student_id", F.coalesce(F.col("n_overdue"), F.lit(0)).cast("bigint").alias("n_overdue")))


def blocked_students(students: DataFrame, contracts: DataFrame, installments: DataFrame) -> DataFrame:
    """Students currently barred from enrolling, with their overdue installment count."""
    return (students.select("student_id", "student_no").distinct()
            .join(overdue_installments_per_student(contracts, installments), "student_id")
            .select("student_id", "student_no", F.col("n_overdue").cast("bigint")))


def history_rule_breaches(contracts: DataFrame) -> DataFrame:
    """Students whose stored contracts already hold two or more open contracts."""
    return (contracts.distinct().where(F.col("ends_on").isNull() & F.col("student_id").isNotNull())
            .groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("n_open"), F.min("contract_id").alias("first_contract_id"))
            .where(F.col("n_open") >= 2))


def admit_contracts(batch: DataFrame, stored: DataFrame, arrival: list[str] | None = None) -> DataFrame:
    """Distinct batch contracts with ``admitted`` and the refusal ``reason``.

    A contract is refused when its student holds a stored open contract, or an
    earlier admitted open contract of the batch.  Refused rows never block, so
    within the batch a student's rows are admitted up to and including their
    first open contract: each later one is refused.  ``arrival`` orders the
    batch (default: created_at, then contract_id).
    """
    arrival = arrival or ["created_at", "contract_id"]
    rows = batch.distinct().withColumn("_arrival", F.struct(*arrival))
    stored_open = (stored.where(F.col("ends_on").isNull() & F.col("student_id").isNotNull())
                   .select("student_id").distinct().withColumn("_stored_open", F.lit(True)))
    first_open = (rows.where(F.col("ends_on").isNull() & F.col("student_id").isNotNull())
                  .groupBy("student_id").agg(F.min("_arrival").alias("_first_open")))
    joined = rows.join(stored_open, "student_id", "left").join(first_open, "student_id", "left")
    refused = F.col("student_id").isNotNull() & (
        F.col("_stored_open").isNotNull() |
        (F.col("_first_open").isNotNull() & (F.col("_arrival") > F.col("_first_open"))))
    return (joined.withColumn(ADMITTED, ~refused)
            .withColumn(REASON, F.when(refused, F.lit(OPEN_CONTRACT_MESSAGE)))
            .drop("_stored_open", "_first_open", "_arrival"))


def students_barred(contracts: DataFrame, installments: DataFrame) -> DataFrame:
    """(student_id) of the students with an overdue installment, who may not enroll."""
    return overdue_installments_per_student(contracts, installments).select("student_id")


def refuse_barred(batch: DataFrame, barred: DataFrame) -> DataFrame:
    """Distinct batch enrollments with ``admitted`` and the refusal ``reason``, given the barred students."""
    refused = F.col("_blocked").isNotNull()
    return (batch.distinct().join(barred.select("student_id", F.lit(True).alias("_blocked")), "student_id", "left")
            .withColumn(ADMITTED, ~refused)
            .withColumn(REASON, F.when(refused, F.lit(OVERDUE_MESSAGE)))
            .drop("_blocked"))


def admit_enrollments(batch: DataFrame, contracts: DataFrame, installments: DataFrame) -> DataFrame:
    """Distinct batch enrollments with ``admitted`` and the refusal ``reason``."""
    return refuse_barred(batch, students_barred(contracts, installments))


def enforce(tagged: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Split a tagged batch into (admitted, refused) and a verdict.

    The verdict counts the batch's rows and refused rows; an atomic insert
    writes nothing unless it says 'accepted'.
    """
    counts = tagged.agg(F.count(F.lit(1)).alias("batch_rows"),
                        F.count_if(~F.col(ADMITTED)).alias("refused_rows")).first()
    verdict = {"batch_rows": counts["batch_rows"], "refused_rows": counts["refused_rows"],
               "verdict": ACCEPTED if counts["refused_rows"] == 0 else REFUSED}
    return tagged.where(F.col(ADMITTED)), tagged.where(~F.col(ADMITTED)), verdict


def insert_enrollment_batch(spark: SparkSession, batch: DataFrame, contracts: DataFrame,
                            installments: DataFrame, store_root: str, atomic: bool = True) -> DataFrame:
    """Check every row of an enrollment batch, then append it to the stored enrollments.

    Atomic (default): one refused row refuses the whole batch and nothing is
    written.  Otherwise admitted rows are appended and refused ones go to the
    quarantine.  Returns the verdict as one row (batch_rows, refused_rows, verdict).
    """
    workspace = new_workspace(spark, "enroll-batch")
    tagged_path = f"{workspace}/tagged"
    admit_enrollments(batch, contracts, installments).write.parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)
    admitted, refused, verdict = enforce(tagged)
    cols = [c for c in batch.columns]
    if verdict["verdict"] == ACCEPTED or not atomic:
        admitted.select(*cols).write.mode("append").parquet(table_path(store_root, "enrollments"))
    if not atomic:
        refused.select(*cols, REASON).write.mode("append").parquet(
            table_path(f"{store_root}/_quarantine", "enrollments"))
    return spark.createDataFrame([(verdict["batch_rows"], verdict["refused_rows"], verdict["verdict"])],
                                 "batch_rows bigint, refused_rows bigint, verdict string")


def insert_contract_batch(spark: SparkSession, batch: DataFrame, store_root: str,
                          arrival: list[str] | None = None) -> DataFrame:
    """Admit a contract batch against the stored contracts and append the admitted ones.

    Refused rows go to the quarantine with the rule's message.  Returns the
    distinct batch rows with ``admitted`` and ``reason``, as decided before
    the write.
    """
    workspace = new_workspace(spark, "contract-batch")
    stored = spark.read.parquet(table_path(store_root, "contracts"))
    tagged_path = f"{workspace}/tagged"
    admit_contracts(batch, stored, arrival).write.parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)
    cols = list(batch.columns)
    tagged.where(F.col(ADMITTED)).select(*cols).write.mode("append").parquet(table_path(store_root, "contracts"))
    tagged.where(~F.col(ADMITTED)).select(*cols, REASON).write.mode("append").parquet(
        table_path(f"{store_root}/_quarantine", "contracts"))
    return tagged


def insert_enrollments(spark: SparkSession, batch: DataFrame, store_root: str) -> DataFrame:
    """Admit an enrollment batch against the stored contracts and installments, appending admitted rows.

    Refused rows go to the quarantine with the rule's message.  Returns the
    distinct batch rows with ``admitted`` and ``reason``.
    """
    workspace = new_workspace(spark, "enrollments")
    contracts = spark.read.parquet(table_path(store_root, "contracts"))
    installments = spark.read.parquet(table_path(store_root, "installments"))
    tagged_path = f"{workspace}/tagged"
    admit_enrollments(batch, contracts, installments).write.parquet(tagged_path)
    tagged = spark.read.parquet(tagged_path)
    cols = list(batch.columns)
    tagged.where(F.col(ADMITTED)).select(*cols).write.mode("append").parquet(table_path(store_root, "enrollments"))
    tagged.where(~F.col(ADMITTED)).select(*cols, REASON).write.mode("append").parquet(
        table_path(f"{store_root}/_quarantine", "enrollments"))
    return tagged


def raise_if_refused(verdict_row: DataFrame, message: str = OVERDUE_MESSAGE) -> None:
    """Raise ``AdmissionRefused`` (SQLSTATE 45000) when an atomic batch was refused."""
    row = verdict_row.first()
    if row["verdict"] == REFUSED:
        raise AdmissionRefused(message, row["refused_rows"])


# Jobs over a dataset root ----------------------------------------------------------------

def open_contract_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return open_contract_counts(read_raw(spark, root, "students"), read_raw(spark, root, "contracts"))


def overdue_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return overdue_counts(read_raw(spark, root, "students"), read_raw(spark, root, "contracts"),
                          read_raw(spark, root, "installments"))


def blocked_students_job(spark: SparkSession, root: str) -> DataFrame:
    return blocked_students(read_raw(spark, root, "students"), read_raw(spark, root, "contracts"),
                            read_raw(spark, root, "installments"))


def history_rule_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    return history_rule_breaches(read_raw(spark, root, "contracts"))
