"""Staffing a term: lead teachers for subjects that have none, and class sections of even size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions import ci_equals
from lectern.operators.running import running
from lectern.plans.timetable import CANCELLED, TERM_END, TERM_START
from lectern.session import new_workspace
from lectern.sources import read_raw, write_table

LEAD = "titular"
MAX_HOURS, CAPACITY = 240, 50


def lead_teacher_plan(subjects: DataFrame, assignments: DataFrame, teachers: DataFrame, max_hours: int = MAX_HOURS) -> DataFrame:
    """Give subjects without a lead teacher one who teaches in the same course and has the hours to spare.

    Returns subject_id, teacher_id and hours.  The plan is made in rounds.  In each, the longest
    open subject of a course asks the teacher with most hours to spare, the second longest the
    next one, and so on; a teacher who is asked by several courses takes the longest subjects
    that fit.  Subjects longer than what anyone in their course can spare sit the round out.  A
    round with any others places at least one, so none is left that somebody could still take.

    Null hours of an assignment count as 0; subjects with null hours aren't planned.
    """
    subjects, assignments = subjects.select("subject_id", "course_id", "hours").distinct(), assignments.distinct()
    known = teachers.select("teacher_id").distinct()
    led = assignments.where(ci_equals("kind", LEAD)).join(known, "teacher_id", "left_semi").select("subject_id").distinct()
    waiting = subjects.where("hours is not null").join(led, "subject_id", "left_anti").checkpoint()
    loads = assignments.groupBy("teacher_id").agg(F.coalesce(F.sum("hours"), F.lit(0)).alias("load"))
    spare = loads.join(known, "teacher_id", "left_semi").select("teacher_id", (max_hours - F.col("load")).alias("spare"))
    staff = (assignments.select("teacher_id", "subject_id").join(subjects, "subject_id").select("course_id", "teacher_id").distinct()
             .join(spare, "teacher_id").checkpoint())

    longest = Window.partitionBy("course_id").orderBy(F.desc("hours"), "subject_id")
    freest = Window.partitionBy("course_id").orderBy(F.desc("spare"), "teacher_id")
    asked_first = Window.partitionBy("teacher_id").orderBy(F.desc("hours"), "subject_id").rowsBetween(Window.unboundedPreceding, 0)
    plan = subjects.sparkSession.createDataFrame([], "subject_id long, teacher_id long, hours int")
    while True:
        most = staff.groupBy("course_id").agg(F.max("spare").alias("most"))
        able = waiting.join(most, "course_id").where("hours <= most").drop("most").checkpoint()
        n_open = able.groupBy("course_id").count().agg(F.max("count")).first()[0]
        if n_open is None:
            return plan
        # No course asks more teachers than it has open subjects, so Spark keeps only that many of each before it shuffles.
        offers = staff.withColumn("place", F.row_number().over(freest)).where(F.col("place") <= n_open)
        asked = (able.withColumn("place", F.row_number().over(longest)).join(offers, ["course_id", "place"]).where("hours <= spare")
                 .withColumn("given", F.sum("hours").over(asked_first)))
        taken = asked.where("given <= spare").select("subject_id", "teacher_id", "hours").checkpoint()
        plan = plan.unionByName(taken).checkpoint()
        waiting = waiting.join(taken, "subject_id", "left_anti").checkpoint()
        spent = taken.groupBy("teacher_id").agg(F.sum("hours").alias("spent"))
        staff = (staff.join(spent, "teacher_id", "left")
                 .select("course_id", "teacher_id", (F.col("spare") - F.coalesce("spent", F.lit(0))).alias("spare")).checkpoint())


def class_sections(enrollments: DataFrame, students: DataFrame, subjects: DataFrame, term_start: str = TERM_START,
                   term_end: str = TERM_END, capacity: int = CAPACITY) -> DataFrame:
    """Split each subject's students of a term into as few sections as ``capacity`` allows, of even size.

    Returns subject_id, student_id, section (from 1) and n_sections.  Students are dealt to the
    sections in turn, by id.  Cancelled enrollments don't count, nor do ids that name no student or subject.
    """
    start, end = (F.lit(d).cast("date") for d in (term_start, term_end))
    active = ~F.coalesce(ci_equals("status", CANCELLED), F.lit(False))
    taken = (enrollments.where((F.col("enrolled_on") >= start) & (F.col("enrolled_on") < end) & active).select("subject_id", "student_id").distinct()
             .join(students.select("student_id"), "student_id", "left_semi").join(subjects.select("subject_id"), "subject_id", "left_semi"))
    placed = running(taken.select("subject_id", "student_id"), "subject_id", ["student_id"], sums={"place": F.lit(1)})
    needed = placed.groupBy("subject_id").agg(F.ceil(F.max("place") / capacity).cast("int").alias("n_sections"))
    return (placed.join(needed, "subject_id")
            .select("subject_id", "student_id", ((F.col("place") - 1) % F.col("n_sections") + 1).cast("int").alias("section"), "n_sections"))


def lead_teacher_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_teacher_plan(*[read_raw(spark, root, t) for t in ("subjects", "assignments", "teachers")])


def form_class_sections_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the class lists to ``store_root`` (by default a fresh folder) and return them as stored."""
    rows = class_sections(*[read_raw(spark, root, t) for t in ("enrollments", "students", "subjects")])
    return spark.read.parquet(write_table(rows, store_root or new_workspace(spark, "class-sections"), "class_sections"))
