"""Appending raw batches to a store: every check against stored rows, both admission rules, both modes.

The store and batches are small rows made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.plans import appending
from lectern.sources import SPECS, read_stored, table_path

T0 = dt.datetime(2025, 1, 1)
FEE = Decimal("612.40")
D = dt.date(2025, 2, 1)


@pytest.fixture()
def store(spark, tmp_path):
    root = str(tmp_path / "store")
    tables = {
        "people": [(1, "Ilda Prates", D, "70481936250", "ana@example.org", None, None, T0)],
        "students": [(10, 1, "M-77-031", "ativo", D, T0)],
        "courses": [(1, "Oceanografia", 9, T0)],
        "subjects": [(5, "Ondas e Marés", 66, 1)],
        "contracts": [(100, 10, D, None, FEE, T0)],
        "installments": [(1000, 100, D, D, FEE, "atrasado")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SPECS[name].schema).write.parquet(table_path(root, name))
    return root


def _people(spark, rows):
    return spark.createDataFrame(rows, SPECS["people"].raw_schema)


def test_atomic_append_refuses_the_whole_batch(spark, store):
    batch = _people(spark, [(2, "Bia", "2001-01-01", "70481936250 ", "bia@example.org", None, None, T0),
                            (3, "Caio", "2001-01-02", "99988877766", "caio@example.org", None, None, T0)])
    tagged = appending.append_batch(spark, store, "people", batch, atomic=True)
    rules = {r["person_id"]: r["rule"] for r in tagged.collect()}
    assert rules == {2: "duplicate:cpf", 3: None}
    assert read_stored(spark, store, "people").count() == 1


def test_quarantine_append_keeps_the_good_rows(spark, store):
    batch = _people(spark, [(2, "Bia", "2001-01-01", "70481936250", "bia@example.org", None, None, T0),
                            (3, "Caio", "2001-02-30", "99988877766", "caio@example.org", None, None, T0),
                            (4, "Duda", "2001-01-03", "55544433322", "ANA@example.org", None, None, T0),
                            (5, "Eva", "2001-01-04", "12312312312", "eva@example.org", None, None, T0)])
    appending.append_batch(spark, store, "people", batch, atomic=False)
    assert sorted(r[0] for r in read_stored(spark, store, "people").select("person_id").collect()) == [1, 5]
    q = spark.read.parquet(f"{store}/_quarantine/people.parquet")
    assert {r["person_id"]: r["rule"] for r in q.collect()} == {
        2: "duplicate:cpf", 3: "type:birth_date", 4: "duplicate:email"}


def test_contract_append_applies_the_open_contract_rule(spark, store):
    batch = spark.createDataFrame([(101, 10, D, None, FEE, T0), (102, 99, D, None, FEE, T0)],
                                  SPECS["contracts"].raw_schema)
    tagged = appending.append_batch(spark, store, "contracts", batch, atomic=False)
    assert {r["contract_id"]: r["rule"] for r in tagged.collect()} == {
        101: appending.OPEN_CONTRACT_RULE, 102: "foreign_key:students"}


def test_enrollment_append_applies_the_overdue_rule_and_labels(spark, store):
    batch = spark.createDataFrame([(10, 5, D, "ATIVA ", T0)], SPECS["enrollments"].raw_schema)
    tagged = appending.append_batch(spark, store, "enrollments", batch, atomic=False)
    assert [r["rule"] for r in tagged.collect()] == [appending.OVERDUE_RULE]
    # Once the installment is no longer overdue the same row is admitted, with its status as a label.
    spark.createDataFrame([(1000, 100, D, D, FEE, "pago")], SPECS["installments"].schema) \
        .write.mode("overwrite").parquet(table_path(store, "installments"))
    appending.append_batch(spark, store, "enrollments", batch, atomic=True)
    got = read_stored(spark, store, "enrollments").collect()
    assert [(r["student_id"], r["status"]) for r in got] == [(10, "ativa")]
    assert read_stored(spark, store, "enrollments").where(F.col("created_at").isNull()).count() == 0


def test_rows_of_an_unstored_parent_are_refused(spark, tmp_path):
    batch = spark.createDataFrame([(1, 999, "M-1", "ativo", D, T0)], SPECS["students"].raw_schema)
    tagged = appending.append_batch(spark, str(tmp_path / "empty"), "students", batch, atomic=False)
    assert [r["rule"] for r in tagged.collect()] == ["foreign_key:people"]


def test_batches_without_ids_continue_the_numbering(spark, store):
    def pay(*rows):
        columns = [f for f in SPECS["payments"].raw_schema.fields if f.name != "payment_id"]
        batch = spark.createDataFrame(list(rows), T.StructType(columns))
        appending.append_batch(spark, store, "payments", batch, atomic=False)
        return sorted((r["payment_id"], r["amount_paid"]) for r in read_stored(spark, store, "payments").collect())

    one, two, three = Decimal("1.00"), Decimal("2.00"), Decimal("3.00")
    # Two rows look alike and stay two payments; the unknown installment uses up no id.
    assert pay((1000, D, two, "PIX", T0), (7, D, two, "pix", T0), (1000, D, one, "pix", T0), (1000, D, one, "pix", T0)) == [
        (1, one), (2, one), (3, two)]
    assert pay((1000, D, three, None, T0)) == [(1, one), (2, one), (3, two), (4, three)]
