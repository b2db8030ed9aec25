"""The overdue-risk scores rank held-out labelled installments well, and are repeatable."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lectern.functions import label_of
from lectern.plans import risk
from lectern.sources.schema import OVERDUE, PAYMENT_STATUS


def test_held_out_auc_and_repeatability(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = risk.predict_overdue_installments_job(spark, root)
    inst = spark.read.parquet(f"{root}/installments.parquet").distinct()
    labels = inst.select("installment_id",
                         (label_of("status", PAYMENT_STATUS) == OVERDUE).cast("double").alias("label"))
    scored = scores.join(labels, "installment_id")
    assert scored.where((F.col("p_overdue") < 0) | (F.col("p_overdue") > 1)).count() == 0
    assert scores.count() == scores.select("installment_id").distinct().count()
    # Only installments due from the cutoff on are scored, and never a training row.
    due = inst.select("installment_id", "due_on")
    assert scores.join(due, "installment_id").where(F.col("due_on") < F.lit(risk.DEFAULT_CUTOFF).cast("date")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_overdue", labelCol="label").evaluate(scored)
    assert auc >= 0.68
    again = risk.predict_overdue_installments_job(spark, root)
    diff = scores.join(again.withColumnRenamed("p_overdue", "p2"), "installment_id")
    assert diff.where(F.abs(F.col("p_overdue") - F.col("p2")) > 1e-9).count() == 0
