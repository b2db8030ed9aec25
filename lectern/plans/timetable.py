"""Exam timetable: time slots for subjects, so that no student has two exams at once."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import ci_equals
from lectern.sources import read_raw

TERM_START, TERM_END = "2025-07-01", "2026-01-01"
CANCELLED = "cancelada"


def _earliest_slots(course: pd.DataFrame) -> pd.DataFrame:
    """Slots for the subjects of one course whose conflicts before them are all settled, here or earlier.

    Each takes the first slot that none of those conflicts holds.
    """
    placed: dict[int, int] = {}
    for row in course.sort_values(["n_conflicts", "subject_id"], ascending=[False, True]).itertuples():
        waits = [c for c in row.open if c not in placed]
        if not waits:
            taken = {*row.taken, *(placed[c] for c in row.open)}
            placed[row.subject_id] = next(s for s in range(1, len(taken) + 2) if s not in taken)
    return pd.DataFrame({"subject_id": placed.keys(), "slot": placed.values()}).astype({"subject_id": "int64", "slot": "int32"})


def exam_timetable(enrollments: DataFrame, subjects: DataFrame, term_start: str = TERM_START, term_end: str = TERM_END) -> DataFrame:
    """One row per subject that somebody takes in the term: subject_id, n_students and slot, from 1.

    Subjects are placed in a fixed order, those with most conflicts first, each into the
    first slot that is free of conflicts.  Courses are worked on side by side: a subject
    waits only for conflicting ones before it in that order, and few of those belong to
    other courses, so a few rounds are enough.  Cancelled enrollments don't count.
    """
    start, end = (F.lit(d).cast("date") for d in (term_start, term_end))
    active = ~F.coalesce(ci_equals("status", CANCELLED), F.lit(False))
    taken = (enrollments.where((F.col("enrolled_on") >= start) & (F.col("enrolled_on") < end) & active).select("student_id", "subject_id")
             .join(subjects.select("subject_id", "course_id").distinct(), "subject_id").distinct().checkpoint())
    sizes = taken.groupBy("subject_id", "course_id").agg(F.count("student_id").alias("n_students"))
    conflicts = (taken.select("student_id", "subject_id").join(taken.select("student_id", F.col("subject_id").alias("other")), "student_id")
                 .where("subject_id != other").select("subject_id", "other").distinct().checkpoint())
    degrees = conflicts.groupBy("subject_id").agg(F.count("*").alias("n_conflicts"))
    plan = sizes.join(degrees, "subject_id", "left").withColumn("n_conflicts", F.coalesce("n_conflicts", F.lit(0))).checkpoint()
    before = (conflicts.join(degrees, "subject_id").join(degrees.select(F.col("subject_id").alias("other"), F.col("n_conflicts").alias("n_other")), "other")
              .where((F.col("n_other") > F.col("n_conflicts")) | ((F.col("n_other") == F.col("n_conflicts")) & (F.col("other") < F.col("subject_id"))))
              .select("subject_id", "other").checkpoint())

    slots = enrollments.sparkSession.createDataFrame([], "subject_id long, slot int")
    while True:
        waiting = plan.join(slots, "subject_id", "left_anti")
        if waiting.isEmpty():
            return plan.join(slots, "subject_id").select("subject_id", "n_students", "slot")
        held = (before.join(slots.withColumnsRenamed({"subject_id": "other"}), "other", "left").groupBy("subject_id")
                .agg(F.collect_set("slot").alias("taken"), F.collect_list(F.when(F.col("slot").isNull(), F.col("other"))).alias("open")))
        none = F.array()
        rows = (waiting.join(held, "subject_id", "left")
                .select("course_id", "subject_id", "n_conflicts", F.coalesce("taken", none.cast("array<int>")).alias("taken"),
                        F.coalesce("open", none.cast("array<bigint>")).alias("open")))
        slots = slots.unionByName(rows.groupBy("course_id").applyInPandas(_earliest_slots, "subject_id long, slot int")).checkpoint()


def exam_timetable_job(spark: SparkSession, root: str) -> DataFrame:
    return exam_timetable(read_raw(spark, root, "enrollments"), read_raw(spark, root, "subjects"))
