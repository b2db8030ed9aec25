"""Academic analytics: pass rates, grade summaries, enrollment counts and teaching load.

Every aggregate here is a hash aggregate with a partial (map-side) phase, so a
subject that holds a tenth of all enrollments is pre-aggregated on each
executor before the shuffle.  Where the input may hold exact replays, rows are
de-duplicated first ("exact repeated rows count once").
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions import ci_equals, label_of, passed
from lectern.sources import read_raw
from lectern.sources.schema import ENROLLMENT_STATUS, LEAD

OTHER = "other"


def _valid_grade(c: str = "final_grade"):
    return F.col(c).isNotNull() & F.col(c).between(0, 10)


def _grades_with_course(grades: DataFrame, subjects: DataFrame) -> DataFrame:
    """Distinct grade rows placed in the course of their subject (unknown subjects drop out)."""
    return grades.distinct().join(subjects.select("subject_id", "course_id"), "subject_id")


def course_pass_rates(grades: DataFrame, subjects: DataFrame, courses: DataFrame) -> DataFrame:
    """Share of recorded final grades that pass, per course."""
    subj = subjects.select("subject_id", "course_id")
    crs = courses.select("course_id", "course_name")
    g = grades.distinct().join(subj, "subject_id").join(crs, "course_id")
    return (g.groupBy("course_id", "course_name")
             .agg(F.count(F.lit(1)).alias("n_graded"),
                  F.count_if(passed()).alias("n_passed"))
             .withColumn("pass_rate", F.col("n_passed") / F.col("n_graded")))


def subject_outcome_summary(grades: DataFrame) -> DataFrame:
    """Per subject: graded rows, passes, mean grade and highest absences (values as stored)."""
    return (grades.distinct().where(F.col("subject_id").isNotNull())
            .groupBy("subject_id")
            .agg(F.count(F.lit(1)).alias("n_graded"),
                 F.count_if(passed()).alias("n_passed"),
                 # Exact decimal sum, one division: the same value however rows are partitioned.
                 (F.sum("final_grade").cast("double") / F.count("final_grade")).alias("avg_grade"),
                 F.max("absences").alias("max_absences")))


def grade_distribution(grades: DataFrame, subjects: DataFrame) -> DataFrame:
    """Histogram of valid final grades in one-point buckets (10.00 falls in bucket 9), per course."""
    g = _grades_with_course(grades.where(_valid_grade()), subjects)
    bucket = F.least(F.floor("final_grade").cast("int"), F.lit(9))
    return g.groupBy("course_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def median_grade_by_subject(grades: DataFrame) -> DataFrame:
    """Exact median of valid final grades per subject.

    ``percentile`` keeps the values of each group; with grades in hundredths
    (at most 1,001 distinct values) its per-group state is a bounded value
    histogram, so even the common-core subject aggregates in small memory.
    """
    g = grades.distinct().where(F.col("subject_id").isNotNull() & _valid_grade())
    return (g.groupBy("subject_id")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile(F.col("final_grade").cast("double"), F.lit(0.5)).alias("median_grade")))


def top_subjects_by_enrollment(enrollments: DataFrame, subjects: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subjects with the most distinct enrolled students (ties by subject id)."""
    counts = (enrollments.where(F.col("subject_id").isNotNull() & F.col("student_id").isNotNull())
              .select("subject_id", "student_id").distinct()
              .groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_students")))
    # Top-k is the feature: take the k best before touching subject names.
    top = counts.orderBy(F.desc("n_students"), F.asc("subject_id")).limit(k)
    names = subjects.groupBy("subject_id").agg(F.min("subject_name").alias("subject_name"))
    ranked = top.join(names, "subject_id", "left")
    w = Window.orderBy(F.desc("n_students"), F.asc("subject_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "subject_id", "subject_name", "n_students")


def enrollment_counts_by_term_status(enrollments: DataFrame) -> DataFrame:
    """Distinct enrollments per academic half-year and status label ('other' for unknown labels)."""
    e = enrollments.distinct().where(F.col("enrolled_on").isNotNull())
    status = F.when(F.col("status").isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(label_of("status", ENROLLMENT_STATUS), F.lit(OTHER)))
    half = F.when(F.month("enrolled_on") <= 6, F.lit(1)).otherwise(F.lit(2))
    return (e.groupBy(F.year("enrolled_on").alias("year"), half.alias("half"), status.alias("status"))
             .agg(F.count(F.lit(1)).alias("n")))


def course_term_enrollment(enrollments: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per course and academic half-year: distinct students, enrollments and cancelled share.

    Enrollments are placed in the course of their subject (unknown subjects drop
    out); repeated rows count once.  Students are counted once per course and
    term however many of its subjects they take: distinct (course, term,
    student) triples are formed first, so the aggregate stays map-side combined.
    """
    e = (enrollments.distinct().where(F.col("enrolled_on").isNotNull())
         .join(subjects.select("subject_id", "course_id"), "subject_id")
         .withColumn("year", F.year("enrolled_on"))
         .withColumn("half", F.when(F.month("enrolled_on") <= 6, F.lit(1)).otherwise(F.lit(2))))
    keys = ["course_id", "year", "half"]
    rows = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_enrollments"),
        F.count_if(F.coalesce(ci_equals("status", "cancelada"), F.lit(False))).alias("n_cancelled"))
    students = (e.where(F.col("student_id").isNotNull()).select(*keys, "student_id").distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_students")))
    return (rows.join(students, keys, "left")
            .select(*keys, F.coalesce(F.col("n_students"), F.lit(0)).cast("bigint").alias("n_students"),
                    "n_enrollments", (F.col("n_cancelled") / F.col("n_enrollments")).alias("cancelled_share")))


def teacher_workload(assignments: DataFrame) -> DataFrame:
    """Per teacher: distinct subjects, total assigned hours and lead roles."""
    a = assignments.distinct().where(F.col("teacher_id").isNotNull())
    return (a.groupBy("teacher_id")
             .agg(F.count_distinct("subject_id").alias("n_subjects"),
                  F.coalesce(F.sum("hours"), F.lit(0)).cast("bigint").alias("total_hours"),
                  F.count_if(F.coalesce(ci_equals("kind", LEAD), F.lit(False))).alias("n_lead")))


def subjects_without_teacher(subjects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Subjects no assignment names."""
    return (subjects.select("subject_id", "subject_name", "course_id").distinct()
            .join(assignments.select("subject_id"), "subject_id", "left_anti"))


def students_without_enrollment(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Students no enrollment names."""
    return (students.select("student_id", "student_no", "status", "admitted_on").distinct()
            .join(enrollments.select("student_id"), "student_id", "left_anti"))


def first_enrollment_per_student(enrollments: DataFrame) -> DataFrame:
    """Each student's first and last enrollment dates and number of distinct subjects."""
    return (enrollments.where(F.col("student_id").isNotNull())
            .groupBy("student_id")
            .agg(F.min("enrolled_on").alias("first_enrolled_on"),
                 F.max("enrolled_on").alias("last_enrolled_on"),
                 F.count_distinct("subject_id").alias("n_subjects")))


# Jobs over a dataset root ----------------------------------------------------------------

def course_pass_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return course_pass_rates(read_raw(spark, root, "grades"), read_raw(spark, root, "subjects"),
                             read_raw(spark, root, "courses"))


def subject_outcome_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return subject_outcome_summary(read_raw(spark, root, "grades"))


def grade_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_distribution(read_raw(spark, root, "grades"), read_raw(spark, root, "subjects"))


def median_grade_by_subject_job(spark: SparkSession, root: str) -> DataFrame:
    return median_grade_by_subject(read_raw(spark, root, "grades"))


def top_subjects_by_enrollment_job(spark: SparkSession, root: str) -> DataFrame:
    return top_subjects_by_enrollment(read_raw(spark, root, "enrollments"), read_raw(spark, root, "subjects"))


def enrollment_counts_by_term_status_job(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_counts_by_term_status(read_raw(spark, root, "enrollments"))


def course_term_enrollment_job(spark: SparkSession, root: str) -> DataFrame:
    return course_term_enrollment(read_raw(spark, root, "enrollments"), read_raw(spark, root, "subjects"))


def teacher_workload_job(spark: SparkSession, root: str) -> DataFrame:
    return teacher_workload(read_raw(spark, root, "assignments"))


def subjects_without_teacher_job(spark: SparkSession, root: str) -> DataFrame:
    return subjects_without_teacher(read_raw(spark, root, "subjects"), read_raw(spark, root, "assignments"))


def students_without_enrollment_job(spark: SparkSession, root: str) -> DataFrame:
    return students_without_enrollment(read_raw(spark, root, "students"), read_raw(spark, root, "enrollments"))


def first_enrollment_per_student_job(spark: SparkSession, root: str) -> DataFrame:
    return first_enrollment_per_student(read_raw(spark, root, "enrollments"))
