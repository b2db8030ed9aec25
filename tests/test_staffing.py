"""Lead teachers, class sections, record history and monthly totals, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from lectern.plans import dashboard, history, staffing
from lectern.sources import SPECS, read_raw

SUBJECT, ASSIGNMENT = "subject_id long, course_id long, hours int", "teacher_id long, subject_id long, kind string, hours int"


def _check_plan(plan, subjects, assignments, teachers, limit):
    """The plan keeps every teacher's limit and leaves out no subject that somebody could still take."""
    subjects, assignments = set(subjects), set(assignments)
    course = {s: c for s, c, _ in subjects}
    led = {s for t, s, kind, _ in assignments if (kind or "").strip().lower() == "titular" and t in teachers}
    able, load = defaultdict(set), Counter()
    for t, s, _, hours in assignments:
        load[t] += hours or 0
        if t in teachers and s in course:
            able[course[s]].add(t)
    open_subjects = {s: (c, h) for s, c, h in subjects if h is not None and s not in led}
    given = {r["subject_id"]: r["teacher_id"] for r in plan}
    assert len(given) == len(plan) and given.keys() <= open_subjects.keys()
    for r in plan:
        c, hours = open_subjects[r["subject_id"]]
        assert r["teacher_id"] in able[c] and r["hours"] == hours
        load[r["teacher_id"]] += hours
    assert all(load[t] <= limit for t in given.values())
    assert not [s for s, (c, h) in open_subjects.items() if s not in given and any(load[t] + h <= limit for t in able[c])]
    return given


def test_lead_teachers_keep_their_limit_and_leave_no_subject_that_fits(spark):
    draw = random.Random(11)
    subjects = [(s, s % 3, draw.choice([None, 0, 30, 40, 60, 80, 127])) for s in range(60)]
    # Teacher 1 teaches in every course; teachers from 20 on aren't registered.
    assignments = [(t, draw.randrange(60), draw.choice(["titular", "TITULAR ", "auxiliar", None]), draw.choice([None, 20, 40])) for t in range(25) for _ in range(2)]
    assignments += [(1, s, "auxiliar", 5) for s in range(3)] + assignments[:4]
    teachers = set(range(20))
    frames = (spark.createDataFrame(subjects, SUBJECT), spark.createDataFrame(assignments, ASSIGNMENT), spark.createDataFrame([(t,) for t in teachers], "teacher_id long"))
    plan = staffing.lead_teacher_plan(*frames).collect()
    assert len(_check_plan(plan, subjects, assignments, teachers, 240)) > 10
    assert sorted(plan) == sorted(staffing.lead_teacher_plan(*[f.repartition(5) for f in frames]).collect())
    _check_plan(staffing.lead_teacher_plan(*frames, max_hours=90).collect(), subjects, assignments, teachers, 90)


def test_lead_teachers_for_all_subjects(spark, odd_root, small_root):
    for root in (odd_root, small_root):
        subjects, assignments, teachers = (read_raw(spark, root, t) for t in ("subjects", "assignments", "teachers"))
        rows = [tuple(r) for r in assignments.distinct().select("teacher_id", "subject_id", "kind", "hours").collect()]
        plan = staffing.lead_teacher_plan(subjects, assignments, teachers).collect()
        _check_plan(plan, map(tuple, subjects.select("subject_id", "course_id", "hours").collect()), rows, {r[0] for r in teachers.select("teacher_id").collect()}, 240)


def test_sections_are_even_and_hold_every_student_once(spark, small_root):
    enrollments, students, subjects = (read_raw(spark, small_root, t) for t in ("enrollments", "students", "subjects"))
    got = staffing.class_sections(enrollments, students, subjects, capacity=7).collect()
    active = enrollments.where("enrolled_on >= '2025-07-01' and enrolled_on < '2026-01-01'").where(~F.coalesce(F.lower(F.trim("status")) == "cancelada", F.lit(False)))
    known = [{r[0] for r in df.select(c).collect()} for df, c in ((subjects, "subject_id"), (students, "student_id"))]
    want = {(r[0], r[1]) for r in active.select("subject_id", "student_id").collect() if r[0] in known[0] and r[1] in known[1]}
    assert {(r["subject_id"], r["student_id"]) for r in got} == want and len(got) == len(want) > 0
    sizes = defaultdict(Counter)
    for r in got:
        sizes[r["subject_id"], r["n_sections"]][r["section"]] += 1
    assert len({s for s, _ in sizes}) == len(sizes)
    for (_, n), by_section in sizes.items():
        assert set(by_section) == set(range(1, n + 1)) and n == -(-sum(by_section.values()) // 7)
        assert max(by_section.values()) - min(by_section.values()) <= 1


def test_history_of_a_person_who_moves_and_moves_back(spark):
    def row(person, address, day, name="Ana"):
        return (person, name, None, "111", None, None, address, dt.datetime(2025, 1, day))

    people = spark.createDataFrame([row(1, "A", 1), row(1, "A", 1), row(1, "A", 2), row(1, "B", 3), row(1, "A", 5), row(2, None, 1), row(2, "x", 4), row(2, "y", 4)],
                                   SPECS["people"].raw_schema)
    ordered, unordered = history.split_by_order(people)
    assert {(r["person_id"], r["address"]) for r in unordered.collect()} == {(2, "x"), (2, "y")}
    versions = history.person_history(ordered)
    got = {(r["person_id"], r["address"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in versions.collect()}
    assert got == {(1, "A", 1, 3), (1, "B", 3, 5), (1, "A", 5, None), (2, None, 1, None)}
    assert {(r["person_id"], r["address"]) for r in history.on_file(versions, "2025-01-03 00:00:00").collect()} == {(1, "B"), (2, None)}


def test_a_batch_added_again_counts_once(spark, tmp_path):
    path, day = f"{tmp_path}/totals", dt.date
    bill, pay = "installment_id long, period date, amount decimal(10,2)", "payment_id long, paid_on date, amount_paid decimal(10,2)"
    first = spark.createDataFrame([(1, day(2025, 1, 1), Decimal(10)), (1, day(2025, 1, 1), Decimal(10)), (2, day(2025, 2, 1), None)], bill)
    later = spark.createDataFrame([(3, day(2025, 1, 1), Decimal(5))], bill)
    paid = spark.createDataFrame([(7, day(2025, 2, 9), Decimal(4))], pay)
    dashboard.add_to_monthly_totals(path, "a", first, paid.limit(0))
    for _ in range(2):
        dashboard.add_to_monthly_totals(path, "b", later, paid)
    assert {tuple(r) for r in dashboard.monthly_totals(spark, path).collect()} == {
        (day(2025, 1, 1), 2, Decimal(15), 0, Decimal(0)), (day(2025, 2, 1), 1, Decimal(0), 1, Decimal(4))}
