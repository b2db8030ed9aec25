"""The reports on a small school made up for these tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lectern.plans import collection, progress, reports
from lectern.sources import SPECS

D, T0 = dt.date(2025, 3, 10), dt.datetime(2025, 1, 1)


def money(text: str) -> Decimal:
    return Decimal(text)


# Two people are called Zélia under the collation; Otto is student and teacher; Uma has no role.
ROWS = {
    "people": [(1, "Zélia Prado", None, "111", "z1@example.org", None, None, T0), (2, "ZELIA PRADO ", None, "222", "z2@example.org", None, None, T0),
               (3, "Otto Brum", None, "333", "o@example.org", None, None, T0), (4, "uma Reis", None, "444", None, None, None, T0),
               (5, "Ábel Luz", None, "555", None, None, None, T0)],
    "students": [(11, 1, "S11", "ativo", D, T0), (12, 2, "S12", None, D, T0), (13, 3, "S13", "inativo", D, T0)],
    "teachers": [(21, 3, "T21", "Doutor", D, T0), (22, 5, "T22", None, D, T0)],
    "courses": [(31, "Botânica", 8, T0), (32, "Música", 6, T0)],
    "subjects": [(41, "raízes", 60, 31), (42, "Folhas", 40, 31), (43, "Ritmo", None, 32)],
    "enrollments": [(12, 41, D, "ativa", T0), (11, 42, D, "cancelada", T0), (11, 41, dt.date(2025, 8, 1), None, T0), (13, 43, D, "ativa", T0)],
    "grades": [(51, 3, 11, 41, money("6.00")), (52, 16, 11, 42, money("9.00")), (53, 0, 12, 41, None)],
    "assignments": [(22, 41, D, 30, "Titular "), (21, 43, D, 20, None), (22, 43, D, 10, "auxiliar")],
    "contracts": [(61, 11, dt.date(2025, 1, 1), dt.date(2025, 6, 30), money("100.00"), T0),
                  (62, 11, dt.date(2025, 6, 30), None, money("120.00"), T0), (63, 12, dt.date(2025, 2, 1), dt.date(2025, 1, 1), money("90.00"), T0)],
    "installments": [(72, 61, dt.date(2025, 2, 1), dt.date(2025, 2, 10), money("100.00"), "atrasado"),
                     (71, 61, dt.date(2025, 3, 1), dt.date(2025, 2, 10), money("100.00"), "PAGO"),
                     (73, 63, dt.date(2025, 2, 1), dt.date(2025, 1, 5), money("90.00"), None)],
    "payments": [(81, 71, D, money("60.00"), "pix", T0), (82, 71, D, money("40.00"), "pix", T0), (83, 72, D, money("30.00"), "pix", T0)],
}


@pytest.fixture(scope="module")
def school(spark):
    return {name: spark.createDataFrame(rows, SPECS[name].raw_schema).repartition(3) for name, rows in ROWS.items()}


def listed(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_people_roles(school):
    flags = {r["cpf"]: (r["is_student"], r["is_teacher"]) for r in reports.people_roles(school["people"], school["students"], school["teachers"]).collect()}
    assert flags == {"111": ("Sim", "Não"), "222": ("Sim", "Não"), "333": ("Sim", "Sim"), "444": ("Não", "Não"), "555": ("Não", "Sim")}


def test_report_card_mixes_namesakes_and_fails_null_grades(school):
    tables = [school[t] for t in ("students", "people", "enrollments", "subjects", "courses", "grades")]
    want = {("Zélia Prado", "Botânica", "raízes", 3, money("6.00"), "Aprovado"), ("Zélia Prado", "Botânica", "Folhas", 16, money("9.00"), "Reprovado"),
            ("ZELIA PRADO ", "Botânica", "raízes", 0, None, "Reprovado")}
    assert set(listed(reports.report_card(*tables, "zelia prado"))) == want
    assert {r[1:] for r in listed(reports.all_report_cards(*tables))} == want
    assert listed(reports.report_card(*tables, "Otto Brum")) == []


def test_unpaid_installments_leave_out_paid_and_unknown(school):
    got = listed(reports.unpaid_installments(*[school[t] for t in ("installments", "contracts", "students", "people")]))
    assert got == [("Zélia Prado", "111", dt.date(2025, 2, 1), dt.date(2025, 2, 10), money("100.00"), "atrasado")]


def test_enrollment_report_is_in_order(school):
    got = listed(reports.enrollment_report(*[school[t] for t in ("enrollments", "students", "people", "subjects")]))
    assert [r[:2] for r in got] == [("Otto Brum", "Ritmo"), ("Zélia Prado", "raízes"), ("Zélia Prado", "Folhas"), ("ZELIA PRADO ", "raízes")]


def test_grade_report_is_in_order(school):
    got = listed(reports.grade_report(*[school[t] for t in ("grades", "students", "people", "subjects")]))
    assert [(r[0], r[1], r[4]) for r in got] == [("Zélia Prado", "Folhas", "Reprovado"), ("Zélia Prado", "raízes", "Aprovado"), ("ZELIA PRADO ", "raízes", "Reprovado")]


def test_billing_ledger_repeats_split_payments_in_order(school):
    got = listed(reports.billing_ledger(*[school[t] for t in ("installments", "contracts", "students", "people", "payments")]))
    assert [(r[0], r[2].day, r[3]) for r in got] == [("ZELIA PRADO ", 5, None), ("Zélia Prado", 10, "PAGO"), ("Zélia Prado", 10, "PAGO"), ("Zélia Prado", 10, "atrasado")]
    assert [r[5] for r in got[:1] + got[3:]] == [None, money("30.00")] and {r[5] for r in got[1:3]} == {money("60.00"), money("40.00")}


def test_teacher_allocation_is_in_order(school):
    got = listed(reports.teacher_allocation(*[school[t] for t in ("assignments", "teachers", "people", "subjects")]))
    assert [(r[0], r[1], r[2]) for r in got] == [("Ábel Luz", "raízes", 30), ("Ábel Luz", "Ritmo", 10), ("Otto Brum", "Ritmo", 20)]


def test_dual_role_people(school):
    assert listed(reports.dual_role_people(school["people"], school["students"], school["teachers"])) == [
        ("Otto Brum", "333", "o@example.org", "S13", "inativo", "T21", "Doutor")]


def test_retention_counts_students_who_return_next_half_year(school):
    got = listed(progress.enrollment_retention_by_course(school["enrollments"], school["subjects"], school["courses"]))
    assert set(got) == {(31, "Botânica", 2025, 1, 2, 1, 0.5), (32, "Música", 2025, 1, 1, 0, 0.0)}
    assert listed(progress.enrollment_retention_by_course(school["enrollments"], school["subjects"], school["courses"], "2025-12-31")) == []


def test_coverage_by_lead_teachers(school):
    got = listed(progress.teacher_subject_coverage(*[school[t] for t in ("courses", "subjects", "assignments", "teachers")]))
    assert set(got) == {(31, "Botânica", 2, 1, 0.5), (32, "Música", 1, 0, 0.0)}


def test_degree_progress(school):
    got = listed(progress.degree_progress(*[school[t] for t in ("enrollments", "grades", "subjects", "courses")]))
    assert set(got) == {(11, 31, 2, 1, 100, 60, 0.5), (12, 31, 2, 0, 100, 0, 0.0), (13, 32, 1, 0, 0, 0, 0.0)}


def test_dunning_counts_what_is_left_to_pay(school):
    tables = [school[t] for t in ("installments", "contracts", "students", "payments")]
    assert listed(collection.dunning_candidates(*tables)) == [(11, "S11", 1, dt.date(2025, 2, 10), money("70.00"))]
    assert listed(collection.dunning_candidates(*tables, as_of="2025-03-12")) == []


def test_overlap_days_count_shared_days_once(school, spark):
    assert set(listed(collection.contract_overlap_days(school["contracts"]))) == {(11, 1), (12, 0)}
    three = spark.createDataFrame([(i, 1, dt.date(2025, 1, i), dt.date(2025, 1, 10 + i), None, T0) for i in (1, 2, 3)], SPECS["contracts"].raw_schema)
    assert listed(collection.contract_overlap_days(three)) == [(1, 11)]


def test_status_refresh_is_stable(school):
    fresh = collection.refresh_installment_status(school["installments"], school["payments"])
    assert {r["installment_id"]: r["status"] for r in fresh.collect()} == {71: "pago", 72: "atrasado", 73: "atrasado"}
    again = collection.refresh_installment_status(fresh, school["payments"])
    assert set(listed(again)) == set(listed(fresh))


def test_billing_run_issues_each_period_once(school):
    new = collection.issue_monthly_installments(school["contracts"], school["students"], school["installments"], "2025-06-30")
    due = dt.date(2025, 6, 10)
    assert sorted(listed(new)) == [(74, 61, dt.date(2025, 6, 30), due, money("100.00"), "pendente"), (75, 62, dt.date(2025, 6, 30), due, money("120.00"), "pendente")]
    both = school["installments"].unionByName(new)
    assert collection.issue_monthly_installments(school["contracts"], school["students"], both, "2025-06-30").count() == 0
