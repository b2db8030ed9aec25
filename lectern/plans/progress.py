"""How students and courses get on: retention, progress towards a degree, and lead teachers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import ci_equals, passed
from lectern.sources import read_raw
from lectern.sources.schema import LEAD

DEFAULT_AS_OF = "2026-01-01"


def half_years(day: Column) -> Column:
    """Half-years since year 0, so that the next one is one more."""
    return F.year(day) * 2 + (F.month(day) > 6).cast("int")


def enrollment_retention_by_course(enrollments: DataFrame, subjects: DataFrame, courses: DataFrame,
                                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per course and half-year, the share of its students who enroll in it again in the next one.

    Half-years whose next one hasn't ended before ``as_of`` can't be judged and are left out.
    """
    catalog = subjects.select("subject_id", "course_id").join(courses.select("course_id", "course_name"), "course_id")
    present = (enrollments.where(F.col("enrolled_on").isNotNull())
               .select("student_id", "subject_id", half_years(F.col("enrolled_on")).alias("term")).distinct()
               .join(catalog, "subject_id").select("student_id", "course_id", "course_name", "term").distinct())
    again = present.select("student_id", "course_id", (F.col("term") - 1).alias("term"), F.lit(1).alias("stays"))
    return (present.where(F.col("term") <= half_years(F.lit(as_of).cast("date")) - 2)
            .join(again, ["student_id", "course_id", "term"], "left")
            .groupBy("course_id", "course_name", F.floor(F.col("term") / 2).cast("int").alias("year"),
                     (F.col("term") % 2 + 1).cast("int").alias("half"))
            .agg(F.count("*").alias("n_students"), F.count("stays").alias("n_retained"))
            .withColumn("retention_rate", F.col("n_retained") / F.col("n_students")))


def teacher_subject_coverage(courses: DataFrame, subjects: DataFrame, assignments: DataFrame,
                             teachers: DataFrame) -> DataFrame:
    """Per course, the share of its subjects that have a lead teacher; null for a course without subjects."""
    led = (assignments.where(ci_equals("kind", LEAD)).join(teachers.select("teacher_id"), "teacher_id", "left_semi")
           .select("subject_id", F.lit(1).alias("led")).distinct())
    covered = (subjects.select("subject_id", "course_id").join(led, "subject_id", "left")
               .groupBy("course_id").agg(F.count("*").alias("n_subjects"), F.count("led").alias("n_covered")))
    none = F.lit(0).cast("bigint")
    return (courses.select("course_id", "course_name").join(covered, "course_id", "left")
            .select("course_id", "course_name", F.coalesce("n_subjects", none).alias("n_subjects"),
                    F.coalesce("n_covered", none).alias("n_covered"),
                    (F.col("n_covered") / F.col("n_subjects")).alias("coverage")))


def degree_progress(enrollments: DataFrame, grades: DataFrame, subjects: DataFrame, courses: DataFrame) -> DataFrame:
    """Per student and course, how many of the course's subjects and hours the student has passed."""
    catalog = subjects.select("subject_id", "course_id", "hours").join(courses.select("course_id"), "course_id", "left_semi")
    hours = F.coalesce(F.sum("hours"), F.lit(0)).cast("bigint")
    whole = catalog.groupBy("course_id").agg(F.count("*").alias("n_subjects"), hours.alias("total_hours"))
    won = grades.where(passed()).select("student_id", "subject_id", F.lit(1).alias("won")).distinct()
    return (enrollments.select("student_id", "subject_id").distinct().join(won, ["student_id", "subject_id"], "left")
            .join(catalog, "subject_id")
            .groupBy("student_id", "course_id")
            .agg(F.count("won").alias("n_passed"),
                 F.coalesce(F.sum(F.when(F.col("won") == 1, F.col("hours"))), F.lit(0)).cast("bigint").alias("passed_hours"))
            .join(whole, "course_id")
            .select("student_id", "course_id", "n_subjects", "n_passed", "total_hours", "passed_hours",
                    (F.col("n_passed") / F.col("n_subjects")).alias("progress")))


def enrollment_retention_by_course_job(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return enrollment_retention_by_course(*[read_raw(spark, root, t) for t in ("enrollments", "subjects", "courses")], as_of)


def teacher_subject_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return teacher_subject_coverage(*[read_raw(spark, root, t) for t in ("courses", "subjects", "assignments", "teachers")])


def degree_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return degree_progress(*[read_raw(spark, root, t) for t in ("enrollments", "grades", "subjects", "courses")])
