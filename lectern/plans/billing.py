"""Billing analytics: balances, status audits, monthly summaries and contract checks.

Payments are aggregated per installment before they meet installments, so a
split payment never multiplies the billed amount (the ledger report repeats it,
these jobs do not).  Rows are de-duplicated first where the input may hold
exact replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import ci_equals, label_of, month_start
from lectern.operators.overlaps import overlapping_pairs
from lectern.sources import read_raw
from lectern.sources.schema import OVERDUE, PAID, PAYMENT_METHOD, PAYMENT_STATUS, PENDING

OTHER = "other"

PAID_WITHOUT_FUNDS = "paid_without_funds"
FUNDS_WITHOUT_PAID = "funds_without_paid"


def _zero_money():
    return F.lit(0).cast("decimal(20,2)")


def _paid_per_installment(payments: DataFrame) -> DataFrame:
    """Distinct payments summed per installment: (installment_id, n_payments, total_paid)."""
    return (payments.distinct().where(F.col("installment_id").isNotNull())
            .groupBy("installment_id")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.sum("amount_paid").alias("total_paid")))


def installment_payment_totals(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Per installment: amount billed, payments recorded, total paid and remaining balance."""
    inst = installments.distinct().where(F.col("installment_id").isNotNull()).select("installment_id", "amount")
    paid = _paid_per_installment(payments)
    total = F.coalesce(F.col("total_paid"), _zero_money()).cast("decimal(20,2)")
    return (inst.join(paid, "installment_id", "left")
            .select("installment_id", "amount",
                    F.coalesce(F.col("n_payments"), F.lit(0)).cast("bigint").alias("n_payments"),
                    total.alias("total_paid"),
                    (F.col("amount") - total).cast("decimal(21,2)").alias("balance")))


def payment_status_mismatches(installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Installments whose stored status disagrees with the payments recorded for them."""
    inst = installments.distinct().where(F.col("amount").isNotNull()).select("installment_id", "status", "amount")
    paid = _paid_per_installment(payments).select("installment_id", "total_paid")
    total = F.coalesce(F.col("total_paid"), _zero_money()).cast("decimal(20,2)")
    is_paid = F.coalesce(ci_equals("status", PAID), F.lit(False))
    mismatch = (F.when(is_paid & (total < F.col("amount")), F.lit(PAID_WITHOUT_FUNDS))
                 .when(~is_paid & (total >= F.col("amount")), F.lit(FUNDS_WITHOUT_PAID)))
    return (inst.join(paid, "installment_id", "left")
            .select("installment_id", "status", "amount", total.alias("total_paid"), mismatch.alias("mismatch"))
            .where(F.col("mismatch").isNotNull()))


def monthly_billing_summary(installments: DataFrame) -> DataFrame:
    """Per billing month: installments issued, amount billed and counts by stored status."""
    inst = installments.distinct().where(F.col("period").isNotNull())
    label = label_of("status", PAYMENT_STATUS)
    return (inst.groupBy(month_start("period").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_installments"),
                 F.sum("amount").cast("decimal(20,2)").alias("amount_billed"),
                 F.count_if(label == F.lit(PAID)).alias("n_paid"),
                 F.count_if(label == F.lit(OVERDUE)).alias("n_overdue"),
                 F.count_if(label == F.lit(PENDING)).alias("n_pending"),
                 F.count_if(label.isNull()).alias("n_other")))


def payments_by_method_month(payments: DataFrame) -> DataFrame:
    """Distinct payments and amount received per month of payment and method label."""
    pay = payments.distinct().where(F.col("paid_on").isNotNull())
    method = F.when(F.col("method").isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(label_of("method", PAYMENT_METHOD), F.lit(OTHER)))
    return (pay.groupBy(month_start("paid_on").alias("month"), method.alias("method"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.coalesce(F.sum("amount_paid"), _zero_money()).cast("decimal(20,2)").alias("total_paid")))


def late_payments_by_month(payments: DataFrame, installments: DataFrame) -> DataFrame:
    """Share of payments made after the due date, per month of the due date."""
    pay = payments.distinct().where(F.col("paid_on").isNotNull()).select("installment_id", "paid_on")
    inst = installments.distinct().where(F.col("due_on").isNotNull()).select("installment_id", "due_on")
    days = F.datediff("paid_on", "due_on")
    late = F.col("paid_on") > F.col("due_on")
    return (pay.join(inst, "installment_id")
            .groupBy(month_start("due_on").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.count_if(late).alias("n_late"),
                 F.avg(F.when(late, days.cast("double"))).alias("avg_days_late")))


def student_balances(contracts: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """Per student: total billed, total paid and balance over all contracts."""
    owner = contracts.where(F.col("student_id").isNotNull()).select("contract_id", "student_id").distinct()
    inst = installments.distinct().select("installment_id", "contract_id", "amount")
    paid = _paid_per_installment(payments).select("installment_id", "total_paid")
    # Installments are summed per student before the (already aggregated) payments join in.
    per_inst = inst.join(owner, "contract_id")
    # A plain sum: null when none of the student's installments has an amount.
    billed = per_inst.groupBy("student_id").agg(F.sum("amount").cast("decimal(20,2)").alias("total_billed"))
    inst_ids = per_inst.select("student_id", "installment_id").distinct()
    received = (inst_ids.join(paid, "installment_id")
                .groupBy("student_id").agg(F.sum("total_paid").alias("total_paid")))
    total = F.coalesce(F.col("total_paid"), _zero_money()).cast("decimal(20,2)")
    return (billed.join(received, "student_id", "left")
            .select("student_id", "total_billed", total.alias("total_paid"),
                    (F.col("total_billed") - total).cast("decimal(21,2)").alias("balance")))


def active_contract_roster(contracts: DataFrame, students: DataFrame) -> DataFrame:
    """Open tuition contracts with the student's registration number and the monthly fee."""
    open_c = contracts.distinct().where(F.col("ends_on").isNull())
    st = students.select("student_id", "student_no").distinct()
    return open_c.join(st, "student_id").select("contract_id", "student_id", "student_no", "starts_on",
                                                 "monthly_fee")


def reversed_contract_dates(contracts: DataFrame) -> DataFrame:
    """Contracts whose end date precedes their start date."""
    return (contracts.where(F.col("ends_on") < F.col("starts_on"))
            .select("contract_id", "student_id", "starts_on", "ends_on").distinct())


def contract_overlaps(contracts: DataFrame) -> DataFrame:
    """Pairs of one student's contracts that share at least one day (open contracts never end)."""
    c = (contracts.distinct()
         .where(F.col("student_id").isNotNull() & F.col("starts_on").isNotNull())
         .where(F.col("ends_on").isNull() | (F.col("ends_on") >= F.col("starts_on")))
         .select("student_id", "contract_id", "starts_on", "ends_on"))
    return overlapping_pairs(c, group="student_id", item="contract_id", start="starts_on", end="ends_on").select(
        "student_id", F.col("item_a").alias("contract_id_a"), F.col("item_b").alias("contract_id_b"))


AGING_BUCKETS = ((1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90"))
AGING_OLDEST = "91+"
DEFAULT_AS_OF = "2026-01-01"


def receivables_aging(contracts: DataFrame, installments: DataFrame, payments: DataFrame,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Unpaid tuition past due on ``as_of``, per student and age bucket (days past due).

    An installment is outstanding when its due date is before ``as_of`` and the
    payments made on or before ``as_of`` sum to less than its amount; whatever
    its stored status says.  Buckets: 1-30, 31-60, 61-90 and 91+ days.
    """
    day = F.lit(as_of).cast("date")
    owner = contracts.where(F.col("student_id").isNotNull()).select("contract_id", "student_id").distinct()
    paid = (payments.distinct().where(F.col("paid_on") <= day)
            .groupBy("installment_id").agg(F.sum("amount_paid").alias("paid")))
    due = (installments.distinct().where(F.col("amount").isNotNull() & (F.col("due_on") < day))
           .select("installment_id", "contract_id", "due_on", "amount"))
    left = (F.col("amount") - F.coalesce(F.col("paid"), F.lit(0))).cast("decimal(20,2)")
    age = F.datediff(day, F.col("due_on"))
    bucket = F.lit(AGING_OLDEST)
    for lo, hi, label in reversed(AGING_BUCKETS):
        bucket = F.when(age.between(lo, hi), F.lit(label)).otherwise(bucket)
    return (due.join(paid, "installment_id", "left")
            .withColumn("outstanding", left).where(F.col("outstanding") > 0)
            .join(owner, "contract_id")
            .groupBy("student_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_installments"),
                 F.sum("outstanding").cast("decimal(20,2)").alias("outstanding")))


def dedupe_payment_replays(payments: DataFrame) -> DataFrame:
    """One copy of each distinct payments row (nulls equal to nulls), values unchanged."""
    return payments.distinct()


# Jobs over a dataset root ----------------------------------------------------------------

def installment_payment_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return installment_payment_totals(read_raw(spark, root, "installments"), read_raw(spark, root, "payments"))


def payment_status_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_status_mismatches(read_raw(spark, root, "installments"), read_raw(spark, root, "payments"))


def monthly_billing_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_billing_summary(read_raw(spark, root, "installments"))


def payments_by_method_month_job(spark: SparkSession, root: str) -> DataFrame:
    return payments_by_method_month(read_raw(spark, root, "payments"))


def late_payments_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return late_payments_by_month(read_raw(spark, root, "payments"), read_raw(spark, root, "installments"))


def student_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return student_balances(read_raw(spark, root, "contracts"), read_raw(spark, root, "installments"),
                            read_raw(spark, root, "payments"))


def active_contract_roster_job(spark: SparkSession, root: str) -> DataFrame:
    return active_contract_roster(read_raw(spark, root, "contracts"), read_raw(spark, root, "students"))


def reversed_contract_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return reversed_contract_dates(read_raw(spark, root, "contracts"))


def contract_overlaps_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_overlaps(read_raw(spark, root, "contracts"))


def receivables_aging_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return receivables_aging(read_raw(spark, root, "contracts"), read_raw(spark, root, "installments"),
                             read_raw(spark, root, "payments"), as_of)


def dedupe_payment_replays_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the de-duplicated payments table and return it as written.

    ``out_root`` is the dataset root to write to; by default a fresh folder
    under the session's shared checkpoint root.
    """
    from lectern.session import new_workspace
    from lectern.sources import read_stored, write_table

    target = out_root or new_workspace(spark, "dedupe-payments")
    write_table(dedupe_payment_replays(read_raw(spark, root, "payments")), target, "payments")
    return read_stored(spark, target, "payments")
