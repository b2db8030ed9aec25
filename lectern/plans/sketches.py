"""Approximate enrollment and grade statistics with stated error bounds.

- distinct students per subject: DataSketches HLL (``hll_sketch_agg``), which
  keeps an exact list of hashed ids while a group is small and switches to
  HyperLogLog registers (about 0.8% relative standard error at lgK 14) as it
  grows, so both a twelve-student subject and the common-core subject stay
  well inside a 5% error budget;
- grade quartiles per course: Greenwald-Khanna summaries
  (``percentile_approx``) whose rank error is 1/accuracy of the group size;
- heavy-hitter subjects: a frequent-items sketch (``approx_top_k``) in one pass.

All three keep a bounded summary per group, so the common-core subject that
holds a tenth of enrollments costs the same memory as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources import read_raw

DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000
HEAVY_SUPPORT = 0.01
HEAVY_ERROR = 0.005
#: Values that the frequent-items sketch tracks; counts are off by at most 3.5 / TRACKED of all rows.
TRACKED = 8192
#: Assignments that one task merges; each brings a sketch of up to 16 KB.
LINKS_PER_TASK = 4096


def approx_distinct_students_per_subject(enrollments: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct students per subject (every status counts)."""
    sketch = F.hll_sketch_agg(F.col("student_id"), lg_k)
    return (enrollments.where(F.col("subject_id").isNotNull())
            .groupBy("subject_id")
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("n_students_est")))


def approx_grade_quantiles_by_course(grades: DataFrame, subjects: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of valid final grades per course, with the exact grade count."""
    g = (grades.distinct().where(F.col("final_grade").isNotNull() & F.col("final_grade").between(0, 10))
         .join(subjects.select("subject_id", "course_id"), "subject_id"))
    q = F.percentile_approx(F.col("final_grade").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (g.groupBy("course_id")
             .agg(F.count(F.lit(1)).alias("n_grades"), q.alias("_q"))
             .select("course_id", "n_grades", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                     F.col("_q")[2].alias("p75")))


def approx_top_subjects(enrollments: DataFrame, support: float = HEAVY_SUPPORT,
                        error: float = HEAVY_ERROR) -> DataFrame:
    """Subjects holding at least ``support`` of all enrollment rows, counts within ``error`` of N."""
    rows = enrollments.where(F.col("subject_id").isNotNull())
    most = int(1 / (support - error)) + 1
    found = rows.agg(F.expr(f"approx_top_k(subject_id, {most}, {TRACKED})").alias("top"), F.count("*").alias("n"))
    return (found.select("n", F.explode("top").alias("top"))
            .where(F.col("top.count") >= (support - error / 2) * F.col("n"))
            .select(F.col("top.item").alias("subject_id"), F.col("top.count").cast("double").alias("n_est")))


def approx_students_per_teacher(assignments: DataFrame, enrollments: DataFrame,
                                lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct students enrolled in the subjects each teacher is assigned to.

    One HLL sketch per subject is built from enrollments, then each teacher's
    subjects' sketches are merged.  A subject taught by many teachers (the
    common-core seminar) hands each of them one small sketch instead of all of
    its enrollment rows, so nothing is paired row by row.  Every task gets the
    sketches of the subject catalog once, and merges them for its own teachers;
    what is shuffled for an assignment is its two ids.
    """
    per_subject = (enrollments.where(F.col("subject_id").isNotNull() & F.col("student_id").isNotNull())
                   .groupBy("subject_id").agg(F.hll_sketch_agg(F.col("student_id"), lg_k).alias("_sketch")))
    tasks = 1 + assignments.count() // LINKS_PER_TASK
    links = (assignments.where(F.col("teacher_id").isNotNull() & F.col("subject_id").isNotNull())
             .select("teacher_id", "subject_id").repartition(tasks, "teacher_id").distinct())
    merged = (links.join(F.broadcast(per_subject), "subject_id", "left")
              .groupBy("teacher_id")
              .agg(F.count(F.lit(1)).alias("n_subjects"), F.hll_union_agg("_sketch").alias("_u")))
    return merged.select("teacher_id", "n_subjects",
                         F.coalesce(F.hll_sketch_estimate("_u"), F.lit(0)).cast("double").alias("n_students_est"))


def approx_distinct_students_per_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_students_per_subject(read_raw(spark, root, "enrollments"))


def approx_grade_quantiles_by_course_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_grade_quantiles_by_course(read_raw(spark, root, "grades"), read_raw(spark, root, "subjects"))


def approx_top_subjects_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_subjects(read_raw(spark, root, "enrollments"))


def approx_students_per_teacher_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_students_per_teacher(read_raw(spark, root, "assignments"), read_raw(spark, root, "enrollments"))
