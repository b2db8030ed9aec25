"""Admission rules: the edge cases of the contract and enrollment rules, and a row-by-row model."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.plans import admission

CONTRACTS = "contract_id bigint, student_id bigint, starts_on date, ends_on date, monthly_fee decimal(10,2), created_at timestamp"
D = dt.date(2026, 1, 15)


def _contract(cid, sid, open_, t):
    return (cid, sid, D, None if open_ else D + dt.timedelta(days=330), None, dt.datetime(2026, 1, 1, 0, 0, t))


def _admitted(df):
    return {r["contract_id"]: r["admitted"] for r in df.collect()}


def test_batch_of_closed_open_closed_open(spark):
    stored = spark.createDataFrame([], CONTRACTS)
    batch = spark.createDataFrame([_contract(1, 7, False, 1), _contract(2, 7, True, 2),
                                   _contract(3, 7, False, 3), _contract(4, 7, True, 4)], CONTRACTS)
    assert _admitted(admission.admit_contracts(batch, stored)) == {1: True, 2: True, 3: False, 4: False}


def test_stored_open_contract_blocks_even_a_closed_one(spark):
    stored = spark.createDataFrame([_contract(1, 7, True, 1)], CONTRACTS)
    batch = spark.createDataFrame([_contract(2, 7, False, 2), _contract(3, 8, True, 3)], CONTRACTS)
    got = admission.admit_contracts(batch, stored)
    assert _admitted(got) == {2: False, 3: True}
    assert got.where("NOT admitted").first()["reason"] == admission.OPEN_CONTRACT_MESSAGE


def test_contract_ending_in_the_future_blocks_nothing(spark):
    stored = spark.createDataFrame([(1, 7, D, dt.date(2030, 1, 1), None, dt.datetime(2026, 1, 1))], CONTRACTS)
    batch = spark.createDataFrame([_contract(2, 7, True, 2)], CONTRACTS)
    assert _admitted(admission.admit_contracts(batch, stored)) == {2: True}


def test_null_student_matches_nothing_and_repeats_count_once(spark):
    stored = spark.createDataFrame([], CONTRACTS)
    row = _contract(1, None, True, 1)
    batch = spark.createDataFrame([row, row, _contract(2, None, True, 2)], CONTRACTS)
    assert _admitted(admission.admit_contracts(batch, stored)) == {1: True, 2: True}


def _model(stored_open: set, rows):
    """Row-by-row: refuse while the student holds an admitted open contract."""
    open_now = set(stored_open)
    out = {}
    for cid, sid, is_open in rows:
        ok = sid not in open_now
        out[cid] = ok
        if ok and is_open:
            open_now.add(sid)
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.booleans()), min_size=1, max_size=8),
       st.sets(st.integers(0, 2), max_size=2), st.integers(1, 4))
def test_contract_rule_matches_row_by_row_model(spark, rows, stored_open, parts):
    stored = spark.createDataFrame([_contract(100 + s, s, True, 0) for s in stored_open], CONTRACTS)
    batch_rows = [_contract(i + 1, sid, is_open, i + 1) for i, (sid, is_open) in enumerate(rows)]
    batch = spark.createDataFrame(batch_rows, CONTRACTS).repartition(parts)
    want = _model(stored_open, [(i + 1, sid, is_open) for i, (sid, is_open) in enumerate(rows)])
    assert _admitted(admission.admit_contracts(batch, stored)) == want


INSTALLMENTS = "installment_id bigint, contract_id bigint, period date, due_on date, amount decimal(10,2), status string"
ENROLLMENTS = "student_id bigint, subject_id bigint, enrolled_on date, status string, created_at timestamp"


def test_enrollment_rule(spark):
    contracts = spark.createDataFrame([(1, 1, D, D, None, None), (2, 2, D, D, None, None),
                                       (3, 3, D, None, None, None)], CONTRACTS)
    installments = spark.createDataFrame([
        (10, 1, D, dt.date(2020, 1, 10), None, "pendente"),   # long past due, still only pending
        (20, 2, D, D, None, "Atrasado "),                     # overdue, in other case with a space
        (30, 3, D, D, None, None),                            # null status blocks nothing
    ], INSTALLMENTS)
    batch = spark.createDataFrame([(1, 5, D, "ativa", None), (2, 5, D, "ativa", None),
                                   (3, 5, D, None, None), (2, 5, D, "ativa", None)], ENROLLMENTS)
    got = {r["student_id"]: r["admitted"] for r in admission.admit_enrollments(batch, contracts, installments).collect()}
    assert got == {1: True, 2: False, 3: True}


def test_counts_include_zero_and_ignore_unknown_students(spark):
    students = spark.createDataFrame([(1,), (2,)], "student_id bigint")
    contracts = spark.createDataFrame([(1, 1, D, None, None, None), (2, 1, D, None, None, None),
                                       (3, 9, D, None, None, None)], CONTRACTS)
    got = {r["student_id"]: r["n_open"] for r in admission.open_contract_counts(students, contracts).collect()}
    assert got == {1: 2, 2: 0}
    breaches = admission.history_rule_breaches(contracts).collect()
    assert [(r["student_id"], r["n_open"], r["first_contract_id"]) for r in breaches] == [(1, 2, 1)]


def test_atomic_enrollment_batch_writes_nothing_when_refused(spark, tmp_path):
    store = str(tmp_path)
    contracts = spark.createDataFrame([(1, 1, D, None, None, None)], CONTRACTS)
    installments = spark.createDataFrame([(10, 1, D, D, None, "atrasado")], INSTALLMENTS)
    refused = spark.createDataFrame([(1, 5, D, "ativa", None), (2, 5, D, "ativa", None)], ENROLLMENTS)
    verdict = admission.insert_enrollment_batch(spark, refused, contracts, installments, store).first()
    assert (verdict["batch_rows"], verdict["refused_rows"], verdict["verdict"]) == (2, 1, "refused")
    assert not (tmp_path / "enrollments.parquet").exists()
    fine = spark.createDataFrame([(2, 5, D, "ativa", None), (3, 6, D, None, None)], ENROLLMENTS)
    verdict = admission.insert_enrollment_batch(spark, fine, contracts, installments, store).first()
    assert verdict["verdict"] == "accepted"
    assert spark.read.parquet(f"{store}/enrollments.parquet").count() == 2


def test_refused_verdict_raises_with_sqlstate(spark):
    row = spark.createDataFrame([(3, 1, "refused")], "batch_rows bigint, refused_rows bigint, verdict string")
    try:
        admission.raise_if_refused(row)
    except admission.AdmissionRefused as exc:
        assert "45000" in str(exc) and exc.refused_rows == 1
    else:
        raise AssertionError("expected a refusal")
