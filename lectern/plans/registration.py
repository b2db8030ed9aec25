"""Registering new students from forms that carry no ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import grouping_keys
from lectern.operators.dense_ids import assign_dense_ids
from lectern.sources import SPECS, read_stored, write_table

#: What a form says about the person and about the student.
PERSON_COLUMNS = ("name", "birth_date", "cpf", "email", "phone", "address")
STUDENT_COLUMNS = ("student_no", "status", "admitted_on", "created_at")


def register_students(spark: SparkSession, store_root: str, forms: DataFrame) -> DataFrame:
    """Create a student role for every form, and its person where the store has none with that tax number.

    Tax numbers compare without case, accents and trailing spaces.  New ids go on from the
    largest stored ones without gaps, in the order of the forms' created_at and student_no;
    a person on several forms is created once, as the first one says.  The forms must have
    passed the row checks of both tables.  Appends to the stored people and students, and
    returns student_id, person_id, student_no, cpf and new_person for each form.
    """
    people, students = read_stored(spark, store_root, "people"), read_stored(spark, store_root, "students")
    last_person, last_student = (df.agg(F.coalesce(F.max(c), F.lit(0))).first()[0] for df, c in ((people, "person_id"), (students, "student_id")))

    asked = assign_dense_ids(forms.select(*PERSON_COLUMNS, *STUDENT_COLUMNS), [F.col("created_at"), F.col("student_no")], last_student + 1, "student_id")
    # Equal where tax numbers are equal, and quicker to sort than collated text.
    same_number = grouping_keys(people.select("cpf").unionByName(asked.select("cpf")), ["cpf"])["cpf"]
    known = people.select(same_number.alias("_key"), "person_id")
    matched = asked.withColumn("_key", same_number).join(known, "_key", "left").checkpoint()
    first = (matched.where("person_id is null").groupBy("_key")
             .agg(F.min_by(F.struct("student_id", *PERSON_COLUMNS, "created_at"), "student_id").alias("form")).select("form.*"))
    created = assign_dense_ids(first, [F.col("student_id")], last_person + 1, "new_id")
    registered = (matched.join(created.select(same_number.alias("_key"), "new_id"), "_key", "left")
                  .withColumns({"new_person": F.col("person_id").isNull(), "person_id": F.coalesce("person_id", "new_id")}).checkpoint())

    write_table(created.withColumnRenamed("new_id", "person_id").select(*SPECS["people"].column_names), store_root, "people", mode="append")
    write_table(registered.select(*SPECS["students"].column_names), store_root, "students", mode="append")
    return registered.select("student_id", "person_id", "student_no", "cpf", "new_person")
