"""Data-quality jobs: the declared rules of the school tables, evaluated over stored rows.

The database these records come from declares its rules (not-null columns,
text lengths, small-integer types, the grade check, enumerations, primary,
unique and foreign keys) and leaves them to the server.  Here each rule is a
distributed job that counts or lists the rows breaking it.  Text keys compare
under the collation; aggregations have a map-side phase, and parent lookups are
anti-joins that Spark can broadcast when the parent key set turns out small at
run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions import ci, is_iso_date, label_of, text_length
from lectern.sources import SPECS, read_raw
from lectern.sources.schema import UNSIGNED_TINYINT, TINYINT

LOAD_TABLES = ("people", "courses", "subjects", "students", "teachers", "enrollments", "grades",
               "assignments", "contracts", "installments", "payments")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _counts_by_column(df: DataFrame, table: str, conditions: dict[str, object]) -> DataFrame:
    """One scan of ``df`` counting rows per condition, as rows (table_name, column_name, n_rows)."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in enumerate(conditions.values())])
    stack = ", ".join(f"'{name}', c{i}" for i, name in enumerate(conditions))
    return agg.selectExpr(f"stack({len(conditions)}, {stack}) AS (column_name, n_rows)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("n_rows").cast("bigint"))


def missing_required_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in every required column, per table and column, zero counts included."""
    return _union([
        _counts_by_column(tables[t], t, {c: F.col(c).isNull() for c in SPECS[t].required})
        for t in LOAD_TABLES])


def overlong_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared maximum (characters, trailing spaces not counted)."""
    return _union([
        _counts_by_column(tables[t], t, {c: text_length(c) > n for c, n in SPECS[t].max_chars.items()})
        for t in LOAD_TABLES if SPECS[t].max_chars])


def type_range_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Malformed form dates and small integers outside their declared type, zero counts included."""
    def outside(c, bounds):
        lo, hi = bounds
        return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))

    return _union([
        _counts_by_column(tables["people"], "people", {"birth_date": ~is_iso_date("birth_date")}),
        _counts_by_column(tables["courses"], "courses", {"semesters": outside("semesters", TINYINT)}),
        _counts_by_column(tables["subjects"], "subjects", {"hours": outside("hours", TINYINT)}),
        _counts_by_column(tables["grades"], "grades", {"absences": outside("absences", UNSIGNED_TINYINT)}),
        _counts_by_column(tables["assignments"], "assignments", {"hours": outside("hours", UNSIGNED_TINYINT)}),
    ])


def enum_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values of the enumerated columns that stand for no declared label, with row counts."""
    frames = []
    for t in LOAD_TABLES:
        for c, labels in SPECS[t].enums.items():
            bad = tables[t].where(F.col(c).isNotNull() & label_of(c, labels).isNull())
            frames.append(bad.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
                          .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                  "value", "n_rows"))
    return _union(frames)


def grade_range_violations(grades: DataFrame) -> DataFrame:
    """Distinct grade rows whose final grade is outside 0.00 to 10.00."""
    g = F.col("final_grade")
    return (grades.distinct().where(g.isNotNull() & ((g < 0) | (g > 10)))
            .select("grade_id", "student_id", "subject_id", "final_grade"))


def _key_text(columns: list[str]):
    """A key's parts as decimal text joined by '/'."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in columns])


#: Rows whose keys one task counts.
ROWS_PER_TASK = 500_000


def _row_digest(df: DataFrame):
    """A 64-bit number that tells rows with one key apart; a null counts as a value of its own."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def primary_key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values held by two or more distinct rows, in every table.

    Rows travel as their key and a digest, so wide rows take no more memory than narrow ones,
    and the number of tasks follows the number of rows.
    """
    frames = []
    for t in LOAD_TABLES:
        key = list(SPECS[t].own_id)
        tasks = 1 + tables[t].count() // ROWS_PER_TASK
        rows = (tables[t].where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
                .select(*key, _row_digest(tables[t]).alias("_row"))
                .repartition(tasks, *key, "_row").distinct().repartition(tasks, *key))
        frames.append(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
                      .where(F.col("n_rows") >= 2)
                      .select(F.lit(t).alias("table_name"), _key_text(key).alias("key_value"), "n_rows"))
    return _union(frames)


# Single-column unique keys other than the primary keys, with the table's own id.
SINGLE_UNIQUE_KEYS = (
    ("people", "cpf", "person_id"),
    ("people", "email", "person_id"),
    ("students", "person_id", "student_id"),
    ("students", "student_no", "student_id"),
    ("teachers", "person_id", "teacher_id"),
    ("teachers", "teacher_no", "teacher_id"),
    ("courses", "course_name", "course_id"),
)


def unique_key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Unique-key values (text under the collation) shared by two or more distinct records."""
    frames = []
    for t, c, own in SINGLE_UNIQUE_KEYS:
        df = tables[t].where(F.col(c).isNotNull())
        key = ci(c) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
        frames.append(df.groupBy(key.alias("_k"))
                      .agg(F.min(F.col(c)).cast("string").alias("key_value"),
                           F.count_distinct(own).alias("n_ids"))
                      .where(F.col("n_ids") >= 2)
                      .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                              "key_value", "n_ids"))
    return _union(frames)


def composite_unique_conflicts(subjects: DataFrame, installments: DataFrame, grades: DataFrame) -> DataFrame:
    """Duplicates of the three composite unique keys, keyed by the key's text."""
    s = (subjects.where(F.col("subject_name").isNotNull() & F.col("course_id").isNotNull())
         .groupBy(ci("subject_name").alias("_n"), "course_id")
         .agg(F.min("subject_name").alias("_raw"), F.count_distinct("subject_id").alias("n_ids"))
         .select(F.lit("subjects").alias("table_name"),
                 F.concat_ws("/", "_raw", F.col("course_id").cast("string")).alias("key_value"), "n_ids"))
    i = (installments.where(F.col("contract_id").isNotNull() & F.col("period").isNotNull())
         .groupBy("contract_id", "period").agg(F.count_distinct("installment_id").alias("n_ids"))
         .select(F.lit("installments").alias("table_name"),
                 F.concat_ws("/", F.col("contract_id").cast("string"),
                             F.date_format("period", "yyyy-MM-dd")).alias("key_value"), "n_ids"))
    g = (grades.where(F.col("student_id").isNotNull() & F.col("subject_id").isNotNull())
         .groupBy("student_id", "subject_id").agg(F.count_distinct("grade_id").alias("n_ids"))
         .select(F.lit("grades").alias("table_name"), _key_text(["student_id", "subject_id"]).alias("key_value"),
                 "n_ids"))
    return _union([s, i, g]).where(F.col("n_ids") >= 2)


# The ten single-column foreign keys: (child table, column, parent table, parent id).
FOREIGN_KEYS = (
    ("subjects", "course_id", "courses", "course_id"),
    ("students", "person_id", "people", "person_id"),
    ("teachers", "person_id", "people", "person_id"),
    ("enrollments", "student_id", "students", "student_id"),
    ("enrollments", "subject_id", "subjects", "subject_id"),
    ("assignments", "teacher_id", "teachers", "teacher_id"),
    ("assignments", "subject_id", "subjects", "subject_id"),
    ("contracts", "student_id", "students", "student_id"),
    ("installments", "contract_id", "contracts", "contract_id"),
    ("payments", "installment_id", "installments", "installment_id"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign key is not null and names no parent row, per foreign key."""
    frames = []
    for child, col, parent, pid in FOREIGN_KEYS:
        ids = tables[parent].select(F.col(pid).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = tables[child].select(col).where(F.col(col).isNotNull()).join(ids, col, "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "n_rows"))
    return _union(frames)


def grades_without_enrollment(grades: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Distinct grade rows whose (student, subject) pair is not an enrollment."""
    pairs = enrollments.select("student_id", "subject_id").where(
        F.col("student_id").isNotNull() & F.col("subject_id").isNotNull()).distinct()
    return (grades.distinct().where(F.col("student_id").isNotNull() & F.col("subject_id").isNotNull())
            .join(pairs, ["student_id", "subject_id"], "left_anti")
            .select("grade_id", "student_id", "subject_id"))


def audit_late_unique_rules(courses: DataFrame, subjects: DataFrame, grades: DataFrame) -> DataFrame:
    """Whether the three unique rules added after loading hold on stored rows."""
    def audit(rule, df, key_cols):
        rows = df.distinct().where(reduce(lambda a, b: a & b, [c.isNotNull() for c in key_cols]))
        groups = (rows.groupBy(*[c.alias(f"_k{i}") for i, c in enumerate(key_cols)])
                  .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2))
        return groups.agg(F.count(F.lit(1)).alias("n_groups"),
                          F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")).select(
            F.lit(rule).alias("rule"), "n_groups", "n_rows", (F.col("n_groups") == 0).alias("adoptable"))

    return _union([
        audit("course_name", courses, [ci("course_name")]),
        audit("subject_name_course", subjects, [ci("subject_name"), F.col("course_id")]),
        audit("grade_per_enrollment", grades, [F.col("student_id"), F.col("subject_id")]),
    ])


def namesake_groups(people: DataFrame) -> DataFrame:
    """Names (under the collation) shared by several different people."""
    return (people.where(F.col("name").isNotNull())
            .groupBy(ci("name").alias("_k"))
            .agg(F.min("name").alias("name_key"),
                 F.count_distinct("person_id").alias("n_people"),
                 F.count_distinct("name").alias("n_spellings"))
            .where(F.col("n_people") >= 2)
            .select("name_key", "n_people", "n_spellings"))


# Jobs over a dataset root ----------------------------------------------------------------

def _all(spark, root):
    return {t: read_raw(spark, root, t) for t in LOAD_TABLES}


def missing_required_values_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_required_values(_all(spark, root))


def overlong_values_job(spark: SparkSession, root: str) -> DataFrame:
    return overlong_values(_all(spark, root))


def type_range_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return type_range_violations(_all(spark, root))


def enum_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return enum_violations(_all(spark, root))


def grade_range_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_range_violations(read_raw(spark, root, "grades"))


def primary_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_conflicts(_all(spark, root))


def unique_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_key_conflicts(_all(spark, root))


def composite_unique_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return composite_unique_conflicts(read_raw(spark, root, "subjects"), read_raw(spark, root, "installments"),
                                      read_raw(spark, root, "grades"))


def orphan_references_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_references(_all(spark, root))


def grades_without_enrollment_job(spark: SparkSession, root: str) -> DataFrame:
    return grades_without_enrollment(read_raw(spark, root, "grades"), read_raw(spark, root, "enrollments"))


def audit_late_unique_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_late_unique_rules(read_raw(spark, root, "courses"), read_raw(spark, root, "subjects"),
                                   read_raw(spark, root, "grades"))


def namesake_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return namesake_groups(read_raw(spark, root, "people"))
