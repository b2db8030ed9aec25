"""The office's standard reports over academic and billing records.

Each report is a pure function from DataFrames to a DataFrame, plus a job that
reads the tables it needs from a dataset root.  Joins keep SQL inner/outer
semantics (repeated rows multiply), exactly as the reports were specified, and
names compare and sort under the database collation.  All joins are equi-joins;
Spark picks broadcast or sort-merge per join from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import ci, ci_equals, outcome, role_flag
from lectern.sources import read_raw
from lectern.sources.schema import PAID


def people_roles(people: DataFrame, students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Every person with a yes/no flag for the student role and for the teacher role."""
    s = students.select(F.col("person_id").alias("_sp"), F.lit(1).alias("_is_student"))
    t = teachers.select(F.col("person_id").alias("_tp"), F.lit(1).alias("_is_teacher"))
    p = people.select("person_id", "name", "cpf", "email")
    return (p.join(s, p.person_id == s._sp, "left")
             .join(t, p.person_id == t._tp, "left")
             .select("name", "cpf", "email",
                     role_flag(F.col("_is_student")).alias("is_student"),
                     role_flag(F.col("_is_teacher")).alias("is_teacher")))


def _student_names(students: DataFrame, people: DataFrame, *extra: str) -> DataFrame:
    """(student_id, student_name, extra people columns): the two role tables joined once.

    Joining the dimensions first means a large fact table (enrollments, grades,
    installments) is shuffled once, on student_id, rather than once per hop.
    """
    p = people.select("person_id", F.col("name").alias("student_name"), *extra)
    return students.select("student_id", "person_id").join(p, "person_id").drop("person_id")


def _report_cards(students, people, enrollments, subjects, courses, grades,
                  name: str | None = None) -> DataFrame:
    p = people
    if name is not None:
        # Filter people first: Catalyst keeps it below the joins.
        p = people.where(ci_equals("name", name))
    who = _student_names(students, p)
    en = enrollments.select("student_id", "subject_id")
    catalog = (subjects.select("subject_id", "subject_name", "course_id")
               .join(courses.select("course_id", "course_name"), "course_id"))
    gr = grades.select("student_id", "subject_id", "absences", "final_grade")
    # A name leaves few students, so their enrollments are found before any grade is read in.
    graded = (who.join(en, "student_id").join(gr, ["student_id", "subject_id"]) if name is not None
              else en.join(gr, ["student_id", "subject_id"]).join(who, "student_id"))
    return (graded.join(catalog, "subject_id")
              .withColumn("outcome", outcome("final_grade", "absences")))


def report_card(students, people, enrollments, subjects, courses, grades, student_name: str) -> DataFrame:
    """Graded subjects, with course and outcome, of every student with the given name (namesakes mix)."""
    return _report_cards(students, people, enrollments, subjects, courses, grades, student_name).select(
        "student_name", "course_name", "subject_name", "absences", "final_grade", "outcome")


def all_report_cards(students, people, enrollments, subjects, courses, grades) -> DataFrame:
    """Report cards of every student at once; enrollments without a grade are absent."""
    return _report_cards(students, people, enrollments, subjects, courses, grades).select(
        "student_id", "student_name", "course_name", "subject_name", "absences", "final_grade", "outcome")


def _debtors(installments, contracts, students, people) -> DataFrame:
    owner = contracts.select("contract_id", "student_id").join(_student_names(students, people, "cpf"),
                                                               "student_id")
    return installments.join(owner, "contract_id")


def unpaid_installments(installments, contracts, students, people) -> DataFrame:
    """Installments not marked paid (pending, overdue or unknown status), with the debtor."""
    inst = installments.where(F.col("status").isNotNull() & ~ci_equals("status", PAID))
    return _debtors(inst, contracts, students, people).select(
        "student_name", "cpf", "period", "due_on", "amount", "status")


def enrollment_report(enrollments, students, people, subjects) -> DataFrame:
    """All enrollments with student and subject names, sorted by student name.

    Here and below, ids break ties, so that a common name or date can be split over
    several sort partitions.
    """
    sb = subjects.select("subject_id", "subject_name")
    return (enrollments.select("student_id", "subject_id", "enrolled_on")
            .join(_student_names(students, people), "student_id").join(sb, "subject_id")
            .select("student_name", "subject_name", "enrolled_on")
            .orderBy(ci("student_name"), "student_id", "subject_id"))


def grade_report(grades, students, people, subjects) -> DataFrame:
    """All grades with student, subject and outcome, sorted by student then subject name."""
    sb = subjects.select("subject_id", "subject_name")
    return (grades.select("student_id", "subject_id", "final_grade", "absences")
            .join(_student_names(students, people), "student_id").join(sb, "subject_id")
            .select("student_name", "subject_name", "final_grade", "absences",
                    outcome("final_grade", "absences").alias("outcome"))
            .orderBy(ci("student_name"), ci("subject_name"), "student_id", "subject_id"))


def billing_ledger(installments, contracts, students, people, payments) -> DataFrame:
    """Every installment with each of its payments, if any, sorted by due date.

    An installment paid in several parts appears once per payment, each row
    repeating the full amount, so the amount column must not be summed.
    """
    pay = payments.select("installment_id", "paid_on", "amount_paid")
    inst = installments.select("installment_id", "contract_id", "amount", "due_on", "status")
    return (_debtors(inst, contracts, students, people)
            .join(pay, "installment_id", "left")
            .select("student_name", "amount", "due_on", "status", "paid_on", "amount_paid")
            .orderBy("due_on", "installment_id"))


def teacher_allocation(assignments, teachers, people, subjects) -> DataFrame:
    """Who teaches which subject, with hours, start date and role, sorted by teacher name."""
    t = teachers.select("teacher_id", "person_id")
    p = people.select("person_id", F.col("name").alias("teacher_name"))
    sb = subjects.select("subject_id", "subject_name")
    return (assignments.select("teacher_id", "subject_id", "hours", "assigned_on", "kind")
            .join(t, "teacher_id").join(p, "person_id").join(sb, "subject_id")
            .select("teacher_name", "subject_name", "hours", "assigned_on", "kind")
            .orderBy(ci("teacher_name"), "teacher_id", "subject_id"))


def dual_role_people(people, students, teachers) -> DataFrame:
    """People who are both student and teacher, with both roles' details."""
    s = students.select("person_id", "student_no", F.col("status").alias("student_status"))
    t = teachers.select("person_id", "teacher_no", "qualification")
    return (people.select("person_id", "name", "cpf", "email")
            .join(s, "person_id").join(t, "person_id")
            .select("name", "cpf", "email", "student_no", "student_status", "teacher_no", "qualification"))


def people_without_role(people, students, teachers) -> DataFrame:
    """Registered people who are neither student nor teacher (anti-joins, repeats kept)."""
    return (people.select("person_id", "name", "created_at")
            .join(students.select("person_id"), "person_id", "left_anti")
            .join(teachers.select("person_id"), "person_id", "left_anti"))


# Jobs over a dataset root ----------------------------------------------------------------

def _t(spark, root, *names):
    return [read_raw(spark, root, n) for n in names]


def people_roles_job(spark: SparkSession, root: str) -> DataFrame:
    return people_roles(*_t(spark, root, "people", "students", "teachers"))


# Default name for the report card job; a name shared by several students, spelt
# several ways, so the job shows namesakes mixing.  Pass any name.
DEFAULT_STUDENT_NAME = "Gumercina Alança"


def report_card_job(spark: SparkSession, root: str, student_name: str = DEFAULT_STUDENT_NAME) -> DataFrame:
    return report_card(*_t(spark, root, "students", "people", "enrollments", "subjects", "courses",
                           "grades"), student_name=student_name)


def all_report_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return all_report_cards(*_t(spark, root, "students", "people", "enrollments", "subjects",
                                "courses", "grades"))


def unpaid_installments_job(spark: SparkSession, root: str) -> DataFrame:
    return unpaid_installments(*_t(spark, root, "installments", "contracts", "students", "people"))


def enrollment_report_job(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_report(*_t(spark, root, "enrollments", "students", "people", "subjects"))


def grade_report_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_report(*_t(spark, root, "grades", "students", "people", "subjects"))


def billing_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    return billing_ledger(*_t(spark, root, "installments", "contracts", "students", "people", "payments"))


def teacher_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    return teacher_allocation(*_t(spark, root, "assignments", "teachers", "people", "subjects"))


def dual_role_people_job(spark: SparkSession, root: str) -> DataFrame:
    return dual_role_people(*_t(spark, root, "people", "students", "teachers"))


def people_without_role_job(spark: SparkSession, root: str) -> DataFrame:
    return people_without_role(*_t(spark, root, "people", "students", "teachers"))

