"""Running totals, accounts and study paths against plain Python, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from lectern.operators.running import running
from lectern.plans import collection, journeys, quality, registration, settlement
from lectern.sources import SPECS, read_stored, write_table


@pytest.mark.parametrize("parts", ["1", "7"])
def test_running_totals_of_a_key_with_most_rows(spark, parts):
    draw = random.Random(2)
    rows = [("hot" if i % 4 else f"k{i % 12}", i, draw.choice([None, *range(-3, 9)])) for i in range(2000)]
    before, coalesce = (spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"))
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame(rows, "k string, i int, v int").repartition(5)
        got = running(df, "k", ["i"], sums={"total": F.col("v")}, latest={"top": F.col("v")}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    seen, want = defaultdict(list), []
    for k, i, v in rows:
        seen[k] += [v] if v is not None else []
        want.append((k, i, v, sum(seen[k]) if seen[k] else None, max(seen[k], default=None)))
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_payments_settle_the_oldest_debts(spark):
    day = partial(dt.date, 2025, 1)
    money = Decimal
    contracts = spark.createDataFrame([(1, 7, day(1)), (2, 7, day(1)), (3, 8, day(1))], "contract_id long, student_id long, starts_on date")
    installments = spark.createDataFrame(
        [(10, 1, day(5), money("100.00")), (10, 1, day(5), money("100.00")), (11, 2, day(4), money("30.00")), (12, 1, day(6), None), (13, 3, day(1), money("5.00"))],
        "installment_id long, contract_id long, due_on date, amount decimal(10,2)")
    payments = spark.createDataFrame(
        [(20, 12, day(2), money("50.00")), (21, 10, day(9), money("90.00")), (21, 10, day(9), money("90.00")), (22, 10, day(9), money("-4.00")), (23, 99, day(1), money("9.00"))],
        "payment_id long, installment_id long, paid_on date, amount_paid decimal(10,2)")
    got = {tuple(r) for r in settlement.payment_allocation(contracts, installments, payments).collect()}
    assert got == {(7, 20, 11, money("30.00")), (7, 20, 10, money("20.00")), (7, 21, 10, money("80.00"))}


def test_a_repeated_contract_row_bills_nobody_twice(spark):
    day = partial(dt.date, 2025)
    installments = spark.createDataFrame([(10, 1, day(5, 1), Decimal("100.00"), "atrasado")], "installment_id long, contract_id long, due_on date, amount decimal(10,2), status string")
    contracts = spark.createDataFrame([(1, 7), (1, 7)], "contract_id long, student_id long")
    students = spark.createDataFrame([(7, "S-7")], "student_id long, student_no string")
    payments = spark.createDataFrame([], "installment_id long, paid_on date, amount_paid decimal(10,2)")
    row = collection.dunning_candidates(installments, contracts, students, payments).first()
    assert tuple(row) == (7, "S-7", 1, day(5, 1), Decimal("100.00"))


def test_study_paths_equal_plain_counting(spark):
    draw = random.Random(4)
    rows = [(s, draw.randrange(6), dt.date(2023 + draw.randrange(2), draw.choice([1, 6, 7, 12]), 3)) for s in range(40) for _ in range(7)]
    rows += [(99, 1, None), rows[0]]
    first: dict = defaultdict(dict)
    for student, subject, day in rows:
        if day:
            term = day.year * 2 + (day.month > 6)
            first[student][subject] = min(term, first[student].get(subject, term))
    counts = Counter(path for taken in first.values() for n in (1, 2, 3, 4) for path in itertools.permutations(taken, n)
                     if all(taken[a] < taken[b] for a, b in itertools.pairwise(path)))
    want = {(p, n) for p, n in counts.items() if len(p) > 1 and n >= 3 and n >= 0.1 * counts[p[:1]]}
    got = journeys.study_paths(spark.createDataFrame(rows, "student_id long, subject_id long, enrolled_on date"), 0.1, 3).collect()
    assert len(got) == len(want) and {(tuple(r["path"]), r["n_students"]) for r in got} == want
    assert any(len(p) > 2 for p, _ in want)
    assert all(r["share"] == pytest.approx(r["n_students"] / counts[tuple(r["path"][:1])]) for r in got)


def test_forms_reuse_known_people_and_continue_the_numbering(spark, tmp_path):
    at = partial(dt.datetime, 2025, 8)
    born, store = dt.date(2000, 1, 1), str(tmp_path)
    people = [(5, "Ana", born, "11x", "ana@example.org", None, None, at(1)), (9, "Rui", born, "222", "rui@example.org", None, None, at(1))]
    write_table(spark.createDataFrame(people, SPECS["people"].schema), store, "people")
    write_table(spark.createDataFrame([(40, 9, "S-1", "ativo", born, at(1))], SPECS["students"].schema), store, "students")
    forms = spark.createDataFrame(
        [("Eva", born, "333", "eva@example.org", None, None, "B2", "ativo", born, at(3)), ("Ana", born, "11X ", "ana@example.org", None, None, "B1", "ativo", None, at(3)),
         ("Leo", born, "444", "leo@example.org", None, None, "A9", None, born, at(2)), ("Eva M.", born, "333", "eva@example.org", None, None, "C1", "ativo", born, at(4))],
        "name string, birth_date date, cpf string, email string, phone string, address string, student_no string, status string, admitted_on date, created_at timestamp")
    got = {tuple(r) for r in registration.register_students(spark, store, forms).collect()}
    assert got == {(41, 10, "A9", "444", True), (42, 5, "B1", "11X ", False), (43, 11, "B2", "333", True), (44, 11, "C1", "333", True)}
    assert {(r["person_id"], r["name"]) for r in read_stored(spark, store, "people").collect()} == {(5, "Ana"), (9, "Rui"), (10, "Leo"), (11, "Eva")}
    assert {(r["student_id"], r["person_id"]) for r in read_stored(spark, store, "students").collect()} == {(40, 9), (41, 10), (42, 5), (43, 11), (44, 11)}


def test_late_unique_rules_ignore_case_accents_and_trailing_spaces(spark):
    courses = spark.createDataFrame([(1, "Física"), (2, "FISICA "), (3, "Química"), (4, None), (5, None), (3, "Química")], "course_id long, course_name string")
    subjects = spark.createDataFrame([(1, "Álgebra", 1), (2, "algebra", 2), (3, "Cálculo", 1)], "subject_id long, subject_name string, course_id long")
    grades = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 7, 1), (4, 8, 1), (5, None, 1), (6, None, 1)], "grade_id long, student_id long, subject_id long")
    assert {tuple(r) for r in quality.audit_late_unique_rules(courses, subjects, grades).collect()} == {
        ("course_name", 1, 2, False), ("subject_name_course", 0, 0, True), ("grade_per_enrollment", 1, 3, False)}
