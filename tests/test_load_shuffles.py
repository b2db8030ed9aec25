"""How often a validated load moves its rows, and that rows without a reference stay spread out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lectern.plans import loading
from lectern.sources import SPECS


@pytest.fixture()
def no_broadcast(spark):
    """Small tables are joined and dealt out as large ones are."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _contracts(spark, student_id: str):
    return spark.range(1000).selectExpr("id contract_id", f"{student_id} student_id", "date'2025-01-01' starts_on", "null ends_on", "10.00 monthly_fee")


def test_rows_are_shuffled_once_to_find_copies_and_parents(spark, no_broadcast):
    students = spark.range(50).selectExpr("id student_id")
    checked = loading.check_rows(_contracts(spark, "id % 100"), SPECS["contracts"], {"students": students})
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the rows and the parents' ids
    assert {r["rule"]: r["count"] for r in checked.groupBy("rule").count().collect()} == {None: 500, "foreign_key:students": 500}


def test_rows_without_a_reference_are_spread_over_tasks(spark, no_broadcast):
    students = spark.range(50).selectExpr("id student_id")
    checked = loading.check_rows(_contracts(spark, "cast(null as long)"), SPECS["contracts"], {"students": students})
    rows = checked.select("rule", F.spark_partition_id().alias("task")).collect()
    assert {r["rule"] for r in rows} == {"required:student_id"}
    assert len(rows) == 1000 and len({r["task"] for r in rows}) > 1


def test_whole_rows_stay_in_place_when_few_references_are_unknown(spark):
    students = spark.range(50).selectExpr("id student_id")
    contracts = _contracts(spark, "id % 100")
    checked = loading.check_rows(contracts.unionByName(contracts.where("contract_id < 60")), SPECS["contracts"], {"students": students})
    assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()
    tagged = loading.validate(contracts.unionByName(contracts.where("contract_id < 60")), SPECS["contracts"], {"students": students})
    assert {r["rule"]: r["count"] for r in tagged.groupBy("rule").count().collect()} == {None: 500, "foreign_key:students": 500}
