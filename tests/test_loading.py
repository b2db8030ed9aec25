"""Validated loads match a row-by-row model, and write stored and quarantine tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectern.plans import loading
from lectern.sources import LOAD_ORDER, SPECS, read_stored
from tests.load_model import load_all


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def _rows(records, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in records)


@pytest.fixture(scope="module")
def rebuilt(spark, odd_root, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    summary = loading.rebuild_school_dataset(spark, odd_root, store)
    return store, {r["table_name"]: r.asDict() for r in summary.collect()}


@pytest.fixture(scope="module")
def model(odd_root):
    return load_all(odd_root)


@pytest.mark.parametrize("name", LOAD_ORDER)
def test_rebuild_accepts_exactly_the_model_rows(spark, rebuilt, model, name):
    store, _ = rebuilt
    cols = SPECS[name].column_names
    got = _rows([r.asDict() for r in read_stored(spark, store, name).collect()], cols)
    want = _rows(model[name], cols)
    assert got == want, f"{name}: missing {list((want - got))[:3]} extra {list((got - want))[:3]}"


def test_rebuild_summary_counts(spark, rebuilt, odd_root):
    store, summary = rebuilt
    for name in LOAD_ORDER:
        raw = spark.read.parquet(f"{odd_root}/{name}.parquet")
        row = summary[name]
        assert row["rows_read"] == raw.count()
        assert row["rows_accepted"] == read_stored(spark, store, name).count()
        assert row["rows_rejected"] == raw.distinct().count() - row["rows_accepted"]


def test_rejected_rows_carry_their_rule(spark, rebuilt):
    store, _ = rebuilt
    q = spark.read.parquet(f"{store}/_quarantine/people.parquet")
    rules = {r["rule"].split(":")[0] for r in q.select("rule").distinct().collect()}
    assert {"required", "max_length", "type", "duplicate"} <= rules
    assert q.where(F.col("rule").isNull()).count() == 0


def test_rebuild_twice_gives_the_same_store(spark, odd_root, rebuilt, tmp_path_factory):
    store, first = rebuilt
    again = str(tmp_path_factory.mktemp("again"))
    loading.rebuild_school_dataset(spark, odd_root, again)
    second = {r["table_name"]: r.asDict() for r in loading.rebuild_school_dataset(spark, odd_root, again).collect()}
    assert first == second
    for name in LOAD_ORDER:
        a = read_stored(spark, store, name)
        b = read_stored(spark, again, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_single_table_load_matches_rebuild(spark, odd_root, rebuilt):
    store, _ = rebuilt
    got = loading.load_table(spark, odd_root, "grades")
    want = read_stored(spark, store, "grades")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_unique_laws_hold_in_loaded_tables(spark, rebuilt):
    store, _ = rebuilt
    from lectern.functions import ci
    people = read_stored(spark, store, "people")
    for c in ("cpf", "email"):
        assert people.groupBy(ci(c)).count().where("count > 1").count() == 0
    courses = read_stored(spark, store, "courses")
    assert courses.groupBy(ci("course_name")).count().where("count > 1").count() == 0
    enr = read_stored(spark, store, "enrollments")
    assert enr.groupBy("student_id", "subject_id").count().where("count > 1").count() == 0
