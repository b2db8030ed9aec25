"""Risk that an installment becomes overdue, learned from installments already labelled.

Labels come from the stored status: overdue (1) or paid (0); other statuses
are unlabelled.  Only history before a cutoff date may be used for features
and training, and scores are produced for the labelled installments due on or
after it.  Features are per-student aggregates built with Spark (earlier
payment behaviour, grades, absences, enrollments) plus the installment's own
terms; the model is a distributed logistic regression from ``pyspark.ml``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import label_of
from lectern.sources import read_raw
from lectern.sources.schema import OVERDUE, PAID, PAYMENT_STATUS, ENROLLMENT_STATUS

DEFAULT_CUTOFF = "2025-01-01"

FEATURES = ["hist_rate", "hist_n", "late_share", "avg_days_late", "avg_grade", "fail_share",
            "avg_absences", "n_grades", "n_enrollments", "cancel_share", "amount", "fee",
            "open_contract", "due_month"]


def _student_features(installments, contracts, payments, grades, enrollments, cutoff):
    owner = contracts.select("contract_id", "student_id").where(F.col("student_id").isNotNull()).distinct()
    inst = installments.distinct()
    before = F.col("due_on") < F.lit(cutoff).cast("date")
    label = label_of("status", PAYMENT_STATUS)
    hist = (inst.where(before & label.isin(PAID, OVERDUE)).join(owner, "contract_id")
            .groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("hist_n"),
                 F.sum((label == OVERDUE).cast("double")).alias("hist_overdue")))
    pay = (payments.distinct().select("installment_id", "paid_on")
           .join(inst.where(before).select("installment_id", "contract_id", "due_on"), "installment_id")
           .join(owner, "contract_id")
           .groupBy("student_id")
           .agg(F.avg((F.col("paid_on") > F.col("due_on")).cast("double")).alias("late_share"),
                F.avg(F.greatest(F.datediff("paid_on", "due_on"), F.lit(0)).cast("double")).alias("avg_days_late")))
    g = grades.distinct()
    valid = F.col("final_grade").between(0, 10)
    grade = (g.groupBy("student_id")
             .agg(F.avg(F.when(valid, F.col("final_grade").cast("double"))).alias("avg_grade"),
                  F.avg(F.when(valid, (F.col("final_grade") < 6).cast("double"))).alias("fail_share"),
                  F.avg(F.when(F.col("absences").between(0, 255), F.col("absences").cast("double")))
                  .alias("avg_absences"),
                  F.count(F.lit(1)).cast("double").alias("n_grades")))
    enr = (enrollments.distinct().groupBy("student_id")
           .agg(F.count(F.lit(1)).cast("double").alias("n_enrollments"),
                F.avg((label_of("status", ENROLLMENT_STATUS) == "cancelada").cast("double")).alias("cancel_share")))
    return hist, pay, grade, enr


def overdue_scores(installments: DataFrame, contracts: DataFrame, payments: DataFrame, grades: DataFrame,
                   enrollments: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """(installment_id, p_overdue) for labelled installments due on or after ``cutoff``."""
    hist, pay, grade, enr = _student_features(installments, contracts, payments, grades, enrollments, cutoff)
    label = label_of("status", PAYMENT_STATUS)
    con = (contracts.distinct().where(F.col("contract_id").isNotNull())
           .groupBy("contract_id")
           .agg(F.min("student_id").alias("student_id"), F.max("monthly_fee").cast("double").alias("fee"),
                F.max(F.col("ends_on").isNull().cast("double")).alias("open_contract")))
    rows = (installments.distinct().where(label.isin(PAID, OVERDUE) & F.col("due_on").isNotNull())
            .select("installment_id", "contract_id", "due_on", F.col("amount").cast("double").alias("amount"),
                    (label == OVERDUE).cast("double").alias("label"))
            .join(con, "contract_id", "left")
            .join(hist, "student_id", "left").join(pay, "student_id", "left")
            .join(grade, "student_id", "left").join(enr, "student_id", "left"))
    train_flag = F.col("due_on") < F.lit(cutoff).cast("date")
    # Training rows leave their own label out of the student's history rate.
    own = F.when(train_flag, F.col("label")).otherwise(F.lit(0.0))
    n = F.coalesce(F.col("hist_n"), F.lit(0)) - F.when(train_flag, 1).otherwise(0)
    rows = (rows.withColumn("hist_rate", F.when(n > 0, (F.coalesce(F.col("hist_overdue"), F.lit(0.0)) - own) / n))
            .withColumn("hist_n", n.cast("double"))
            .withColumn("due_month", F.month("due_on").cast("double"))
            .withColumn("is_train", train_flag)
            .select("installment_id", "label", "is_train", *FEATURES))
    # The optimizer passes over the training rows many times: materialize the
    # joined feature table once (in the shared checkpoint folder) instead of
    # recomputing every join on every pass.
    rows = rows.checkpoint(eager=True)
    means = rows.where("is_train").agg(*[F.avg(c).alias(c) for c in FEATURES]).first().asDict()
    filled = rows.fillna({c: float(means[c]) if means[c] is not None else 0.0 for c in FEATURES})
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
    ]).fit(filled.where("is_train"))
    scored = model.transform(filled.where(~F.col("is_train")))
    return scored.select("installment_id", vector_to_array("probability")[1].alias("p_overdue"))


def predict_overdue_installments_job(spark: SparkSession, root: str) -> DataFrame:
    t = {n: read_raw(spark, root, n) for n in ("installments", "contracts", "payments", "grades", "enrollments")}
    return overdue_scores(t["installments"], t["contracts"], t["payments"], t["grades"], t["enrollments"])
