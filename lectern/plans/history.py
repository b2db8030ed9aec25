"""History of person records: what was on file about somebody on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.plans.loading import QUARANTINE
from lectern.session import new_workspace
from lectern.sources import read_raw, write_table

RECORD = ("name", "birth_date", "cpf", "email", "phone", "address")


def split_by_order(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct registrations that have a place in their person's order, and those that share their load time with another one."""
    rows = people.select("person_id", *RECORD, "created_at").distinct()
    shared = rows.groupBy("person_id", "created_at").count().where("count > 1").drop("count")
    return rows.join(shared, ["person_id", "created_at"], "left_anti"), rows.join(shared, ["person_id", "created_at"], "left_semi")


def person_history(registrations: DataFrame) -> DataFrame:
    """One row per version of a person's record, valid from ``valid_from`` up to, not including, ``valid_to``.

    Registrations in a row that say the same form one version; going back to earlier
    values starts a new one.  The latest version has no end.  A person's load times
    must differ, as ``split_by_order`` sees to.
    """
    in_order = Window.partitionBy("person_id").orderBy("created_at")  # a person registers a few times at most
    record = F.struct(*RECORD)
    changed = registrations.withColumn("_starts", ~record.eqNullSafe(F.lag(record).over(in_order))).where("_starts")
    return changed.select("person_id", *RECORD, F.col("created_at").alias("valid_from"), F.lead("created_at").over(in_order).alias("valid_to"))


def on_file(history: DataFrame, instant: str) -> DataFrame:
    """The record of every person known at an instant, such as '2025-03-01 00:00:00'."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("person_id", *RECORD)


def person_history_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the history to ``store_root`` (by default a fresh folder), registrations without an order to its quarantine; returns the history."""
    store = store_root or new_workspace(spark, "person-history")
    ordered, unordered = split_by_order(read_raw(spark, root, "people"))
    write_table(unordered, f"{store}/{QUARANTINE}", "person_history")
    return spark.read.parquet(write_table(person_history(ordered), store, "person_history"))
