"""Record linkage and exam slots, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

from lectern.plans import linkage, timetable


def test_slips_are_found_and_namesakes_are_not(spark):
    draw = random.Random(7)
    given, family = ([f"{a}{b}" for a in x for b in y] for x, y in ((("An", "Ru", "Jo", "Ma"), ("a", "ita", "ao", "elo")), (("Sil", "Cos", "Per", "Mat"), ("va", "ta", "eira", "os"))))
    rows = [(i, f"{draw.choice(given)} {draw.choice(family)} {draw.choice(family)}", f"{draw.randint(1960, 2006)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}",
             f"{draw.randrange(10**11):011}") for i in range(1, 1500)]
    copies = []
    for i, name, born, cpf in rows[:200]:
        at = i % 8
        copies.append((-i, name[:at] + name[at + 1:], born[:-2] + born[:-3:-1] if i % 2 else born, cpf[:at] + cpf[at + 1] + cpf[at] + cpf[at + 2:]))
    odd = [(5000, None, None, None), (5001, None, None, None), (5002, "", "", ""), (5003, rows[900][1], "1950-01-01", None)]
    people = spark.createDataFrame(rows + copies + odd, "person_id long, name string, birth_date string, cpf string")
    found = linkage.likely_same_people(people).collect()
    pairs = {(r["person_a"], r["person_b"]) for r in found}
    assert len(pairs) == len(found) and all(0.5 <= r["p_same"] <= 1 for r in found)
    true = {p for p in pairs if p[0] == -p[1]}
    assert len(true) >= 0.95 * len(copies) and len(true) >= 0.95 * len(pairs)


def test_strangers_with_common_names_and_like_digits_are_seldom_compared(spark):
    draw = random.Random(9)
    rows = [(i, f"{draw.choice('ABCDEFGHIJ')}{draw.choice('aeiou')}{draw.choice(('na', 'lio', 'ra'))} Silva", f"19{draw.randint(60, 99)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}",
             "".join(draw.sample("01234567899", 11))) for i in range(1, 1001)]
    keyed = linkage._with_keys(spark.createDataFrame(rows, "person_id long, name string, birth_date string, cpf string"))
    sizes = keyed.selectExpr("explode(keys) as key").groupBy("key").count().collect()
    assert sum(r["count"] * (r["count"] - 1) // 2 for r in sizes) < 5 * len(rows)


def test_linkage_of_nobody(spark):
    assert linkage.likely_same_people(spark.createDataFrame([], "person_id long, name string, birth_date string, cpf string")).count() == 0


def test_no_student_has_two_exams_at_once(spark):
    draw = random.Random(8)
    rows = [(s, 1 if draw.random() < 0.2 else 100 * (s % 4) + draw.randrange(12), dt.date(2025, draw.choice([6, 8, 10]), 1), draw.choice(["ativa", None, "Cancelada "]))
            for s in range(150) for _ in range(6)]
    subjects = [(100 * c + k, c) for c in range(4) for k in range(12)]
    got = timetable.exam_timetable(spark.createDataFrame(rows, "student_id long, subject_id long, enrolled_on date, status string"),
                                   spark.createDataFrame(subjects, "subject_id long, course_id long")).collect()
    takes = defaultdict(set)
    for student, subject, day, status in rows:
        if day.month > 6 and status != "Cancelada ":
            takes[student].add(subject)
    conflicts = defaultdict(set)
    for taken in takes.values():
        for a, b in itertools.permutations(taken, 2):
            conflicts[a].add(b)
    slots = {r["subject_id"]: r["slot"] for r in got}
    assert {r["subject_id"]: r["n_students"] for r in got} == {s: sum(s in t for t in takes.values()) for s in set().union(*takes.values())}
    for subject, slot in slots.items():
        held = {slots[c] for c in conflicts[subject]}
        assert slot not in held and set(range(1, slot)) <= held
