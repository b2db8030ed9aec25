"""Settling accounts: which debt each payment settles, fees for late ones, and fees billed wrongly."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.running import running
from lectern.sources import read_raw

FINE_RATE, DAILY_RATE = Decimal("0.02"), Decimal("0.00033")


def payment_allocation(contracts: DataFrame, installments: DataFrame, payments: DataFrame) -> DataFrame:
    """How a student's payments, oldest first, settle their tuition debts, oldest first.

    Laid end to end, debts and payments are two rows of intervals over the same money.
    A payment settles the debts that its interval shares money with, and each such pair
    begins where the later of the two does.  Sums that are null or not above zero play no part.
    """
    owners = contracts.where("student_id is not null").select("contract_id", "student_id").distinct()
    billed = installments.distinct().join(owners, "contract_id")
    owed = billed.where("amount > 0").select("student_id", "due_on", "installment_id", "amount")
    paid = (payments.distinct().where("amount_paid > 0")
            .join(billed.select("installment_id", "student_id").distinct(), "installment_id")
            .select("student_id", "paid_on", "payment_id", "amount_paid"))

    def laid_out(rows: DataFrame, day: str, number: str, amount: str, kind: str) -> DataFrame:
        """One row per interval, at its start."""
        ends = running(rows, "student_id", [day, number], sums={"end": F.col(amount)})
        span = F.struct((F.col("end") - F.col(amount)).cast("decimal(20,2)").alias("start"), F.col("end").cast("decimal(20,2)").alias("end"), F.col(number).alias("id"))
        return ends.select("student_id", span["start"].alias("at"), F.lit(kind).alias("kind"), span.alias("span"))

    both = laid_out(owed, "due_on", "installment_id", "amount", "debt").unionByName(laid_out(paid, "paid_on", "payment_id", "amount_paid", "fund"))
    met = running(both, "student_id", ["at", "kind"], latest={k: F.when(F.col("kind") == k, F.col("span")) for k in ("debt", "fund")})
    allocated = F.least("debt.end", "fund.end") - F.col("at")
    return (met.where(F.col("debt").isNotNull() & F.col("fund").isNotNull() & (allocated > 0))
            .select("student_id", F.col("fund.id").alias("payment_id"), F.col("debt.id").alias("installment_id"),
                    allocated.cast("decimal(10,2)").alias("allocated")))


def late_fee_assessment(payments: DataFrame, installments: DataFrame, fine_rate: Decimal = FINE_RATE,
                        daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    """Fine and interest due on late payments, and what was paid beyond the installment's amount.

    An installment's payments settle its amount in order; fees are due on the part of a late
    payment that settles something.
    """
    bills = installments.distinct().where("amount > 0").select("installment_id", "due_on", "amount")
    paid = payments.distinct().where("amount_paid > 0").join(bills, "installment_id")
    ordered = running(paid, "installment_id", ["paid_on", "payment_id"], sums={"so_far": F.col("amount_paid")})
    still_open = F.greatest(F.col("amount") - (F.col("so_far") - F.col("amount_paid")), F.lit(0))
    days = F.datediff("paid_on", "due_on")
    rows = (ordered.where("paid_on > due_on")
            .withColumns({"days_late": days, "principal": F.least("amount_paid", still_open).cast("decimal(10,2)")})
            .withColumns({"fine": F.round(F.col("principal") * F.lit(fine_rate), 2).cast("decimal(18,2)"),
                          "fee_due": F.round(F.col("principal") * (F.lit(fine_rate) + F.lit(daily_rate) * F.col("days_late")), 2).cast("decimal(18,2)"),
                          "surplus": (F.col("amount_paid") - F.col("principal")).cast("decimal(10,2)")}))
    return rows.select("payment_id", "installment_id", "days_late", "principal", "fine",
                       (F.col("fee_due") - F.col("fine")).cast("decimal(18,2)").alias("interest"), "fee_due", "surplus",
                       (F.col("surplus") - F.col("fee_due")).cast("decimal(18,2)").alias("difference"))


def billed_at_old_fee(installments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Installments whose amount isn't the fee in force for the student in that period.

    The contract that covers the period and began last decides.  Fees are looked up once per
    student and period, however many installments share them.
    """
    deals = contracts.distinct()
    bills = (installments.distinct().select("installment_id", "contract_id", "period", "amount")
             .join(deals.select("contract_id", "student_id"), "contract_id"))
    offers = deals.select("student_id", "starts_on", "ends_on", F.struct("starts_on", "contract_id", "monthly_fee").alias("deal"))
    in_force = (bills.select("student_id", "period").distinct().join(offers, "student_id")
                .where((F.col("starts_on") <= F.col("period")) & (F.col("ends_on").isNull() | (F.col("ends_on") >= F.col("period"))))
                .groupBy("student_id", "period").agg(F.max("deal").alias("deal")))
    return (bills.join(in_force, ["student_id", "period"]).where(F.col("amount") != F.col("deal.monthly_fee"))
            .select("installment_id", "student_id", "contract_id", F.col("deal.contract_id").alias("fee_contract_id"), "period",
                    "amount", F.col("deal.monthly_fee").alias("fee"), (F.col("amount") - F.col("deal.monthly_fee")).alias("difference")))


def payment_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_allocation(*[read_raw(spark, root, t) for t in ("contracts", "installments", "payments")])


def late_fee_assessment_job(spark: SparkSession, root: str) -> DataFrame:
    return late_fee_assessment(read_raw(spark, root, "payments"), read_raw(spark, root, "installments"))


def billed_at_old_fee_job(spark: SparkSession, root: str) -> DataFrame:
    return billed_at_old_fee(read_raw(spark, root, "installments"), read_raw(spark, root, "contracts"))
