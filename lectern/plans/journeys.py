"""Students' ways through their studies: how long they stay, where they move, and in which order they learn."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.plans.progress import DEFAULT_AS_OF, half_years
from lectern.sources import read_raw, table_path

MIN_SHARE, MIN_STUDENTS = 0.2, 5


def first_courses(admissions: DataFrame) -> DataFrame:
    """(student_id, course_id, starts_on) of every student's earliest admission; the smallest id decides ties."""
    return (admissions.where("starts_on is not null").groupBy("student_id")
            .agg(F.min(F.struct("starts_on", "admission_id", "course_id")).alias("first"))
            .select("student_id", "first.course_id", "first.starts_on"))


def dropout_curve(admissions: DataFrame, enrollments: DataFrame, courses: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per course and half-year of study, the share of students still enrolled after it.

    A Kaplan-Meier estimate: students are at risk in every term from their first to their last
    one with an enrollment.  Those last seen in the current half-year may well return, so that
    half-year counts neither as survived nor as left.
    """
    day = F.lit(as_of).cast("date")
    current = half_years(F.date_sub(day, 1))
    began = first_courses(admissions).select("student_id", "course_id", half_years(F.col("starts_on")).alias("began"))
    seen = (enrollments.where(F.col("enrolled_on") < day).select("student_id", half_years(F.col("enrolled_on")).alias("half")).distinct()
            .join(began, "student_id").where("half >= began").groupBy("student_id", "course_id", "began")
            .agg((F.min("half") - F.col("began") + 1).alias("first"), (F.max("half") - F.col("began") + 1).alias("last")))
    terms = (seen.select("course_id", "last", (current - F.col("began") + 1).alias("now"), F.explode(F.sequence("first", "last")).alias("term"))
             .where("term < now").groupBy("course_id", "term")
             .agg(F.count("*").alias("n_at_risk"), F.count_if(F.col("term") == F.col("last")).alias("n_left")))
    reported = (terms.join(courses.select("course_id", "semesters").distinct(), "course_id")
                .where(F.col("semesters").isNull() | (F.col("term") < F.col("semesters"))))
    so_far = Window.partitionBy("course_id").orderBy("term")  # a course has a few dozen terms
    return reported.select("course_id", F.col("term").cast("int").alias("term"), "n_at_risk", "n_left",
                           F.product(1 - F.col("n_left") / F.col("n_at_risk")).over(so_far).alias("share_enrolled"))


def transfer_candidates(admissions: DataFrame, enrollments: DataFrame, subjects: DataFrame, courses: DataFrame,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Students with more than half of the last year's subjects in one course that isn't the one they began with."""
    day, known = F.lit(as_of).cast("date"), courses.select("course_id").distinct()
    began = first_courses(admissions.join(known, "course_id", "left_semi")).select("student_id", F.col("course_id").alias("first_course_id"))
    recent = (enrollments.where((F.col("enrolled_on") < day) & (F.col("enrolled_on") >= F.add_months(day, -12)))
              .select("student_id", "subject_id").distinct())
    placed = recent.join(subjects.select("subject_id", "course_id").join(known, "course_id", "left_semi"), "subject_id", "left")
    most = (placed.groupBy("student_id", "course_id").agg(F.count("*").alias("n")).groupBy("student_id")
            .agg(F.sum("n").alias("n_recent"), F.max(F.when(F.col("course_id").isNotNull(), F.struct("n", "course_id"))).alias("most")))
    return (most.where(2 * F.col("most.n") > F.col("n_recent")).join(began, "student_id")
            .where(F.col("most.course_id") != F.col("first_course_id"))
            .select("student_id", "first_course_id", F.col("most.course_id").alias("recent_course_id"), "n_recent", F.col("most.n").alias("n_in_course")))


def study_paths(enrollments: DataFrame, min_share: float = MIN_SHARE, min_students: int = MIN_STUDENTS) -> DataFrame:
    """Orders in which many students take subjects, each in a later half-year than the one before.

    Paths grow by one subject at a time.  Only the half-year in which a student completes a path
    is kept, at the earliest: whatever follows a later one follows that too.  A path no longer
    grows once too few students follow it, since longer ones have fewer still.
    """
    taken = (enrollments.where("enrolled_on is not null").groupBy("student_id", "subject_id")
             .agg(F.min(half_years(F.col("enrolled_on"))).alias("term")).checkpoint())
    begun = taken.groupBy(F.col("subject_id").alias("first")).agg(F.count("*").alias("n_first")).where(F.col("n_first") >= min_students)
    reached = taken.select("student_id", F.col("subject_id").alias("first"), F.array("subject_id").alias("path"), "term")
    later = taken.select("student_id", F.col("subject_id").alias("next"), F.col("term").alias("next_term"))
    found: list[DataFrame] = []
    follows = None  # (first, next) pairs that are paths themselves: no longer path joins others
    while True:
        steps = reached.join(later, "student_id").where("next_term > term")
        if follows is not None:
            steps = steps.join(follows, ["first", "next"], "left_semi")
        grown = steps.select("student_id", "first", F.concat("path", F.array("next")).alias("path"), F.col("next_term").alias("term"))
        counted = (grown.groupBy("first", "path").agg(F.count("*").alias("n_students")).join(begun, "first")
                   .where((F.col("n_students") >= min_students) & (F.col("n_students") >= min_share * F.col("n_first"))).checkpoint())
        found.append(counted.select("path", "n_students", (F.col("n_students") / F.col("n_first")).alias("share")))
        if counted.isEmpty():
            return reduce(DataFrame.unionByName, found)
        if follows is None:
            follows = counted.select("first", F.element_at("path", 2).alias("next"))
        reached = grown.join(counted.select("path"), "path", "left_semi").checkpoint()


def _admissions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "admissions"))


def dropout_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return dropout_curve(_admissions(spark, root), read_raw(spark, root, "enrollments"), read_raw(spark, root, "courses"))


def transfer_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_candidates(_admissions(spark, root), *[read_raw(spark, root, t) for t in ("enrollments", "subjects", "courses")])


def study_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return study_paths(read_raw(spark, root, "enrollments"))
