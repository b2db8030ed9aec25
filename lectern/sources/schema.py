"""Declared schema and integrity rules of the eleven school tables.

One ``TableSpec`` per table gives the stored column types and every rule the
loading jobs enforce: required columns, maximum text lengths, small-integer
ranges, the grade range, enumerated labels, defaults, primary and unique keys,
foreign keys and the order in which rows arrive.  The checks, loads and streams
are generic over these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
DATE = T.DateType()
TS = T.TimestampType()
MONEY = T.DecimalType(10, 2)
GRADE = T.DecimalType(4, 2)

# The five enumerated domains, in their declared spelling.
STUDENT_STATUS = ("ativo", "inativo", "trancado")        # active, inactive, on leave
ENROLLMENT_STATUS = ("ativa", "cancelada", "concluida")  # active, cancelled, completed
ASSIGNMENT_KIND = ("titular", "auxiliar", "convidado")   # lead, assistant, guest
PAYMENT_STATUS = ("pendente", "pago", "atrasado")        # pending, paid, overdue
PAYMENT_METHOD = ("dinheiro", "cartao", "boleto", "pix")  # cash, card, bank slip, instant transfer

PAID = "pago"
OVERDUE = "atrasado"
PENDING = "pendente"
LEAD = "titular"

# Small-integer ranges of the declared column types.
TINYINT = (-128, 127)
UNSIGNED_TINYINT = (0, 255)
GRADE_RANGE = (0, 10)

# Marker for a default filled with the load time.
LOAD_TIME = "load_time"


@dataclass(frozen=True)
class UniqueKey:
    """Columns whose combined value may be held by one row only; ``collated`` ones compare under the collation."""

    name: str
    columns: tuple[str, ...]
    collated: tuple[str, ...] = ()


@dataclass(frozen=True)
class ForeignKey:
    """Columns that must name an existing row of ``parent``."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{'/'.join(self.columns)}->{self.parent}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    own_id: tuple[str, ...]
    required: tuple[str, ...]
    max_chars: dict[str, int] = field(default_factory=dict)
    int_ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    value_ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    arrival: tuple[str, ...] | None = None
    text_dates: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        """Stored schema: every column in its declared type."""
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def raw_schema(self) -> T.StructType:
        """Schema of raw input: like the stored one, but form dates arrive as text."""
        return T.StructType([
            T.StructField(c, TEXT if c in self.text_dates else t, True) for c, t in self.columns])


PEOPLE = TableSpec(
    name="people",
    columns=(("person_id", ID), ("name", TEXT), ("birth_date", DATE), ("cpf", TEXT),
             ("email", TEXT), ("phone", TEXT), ("address", TEXT), ("created_at", TS)),
    own_id=("person_id",),
    required=("person_id", "name", "birth_date", "cpf", "email"),
    max_chars={"name": 100, "cpf": 11, "email": 100, "phone": 15, "address": 200},
    defaults={"created_at": LOAD_TIME},
    unique_keys=(UniqueKey("person_id", ("person_id",)),
                 UniqueKey("cpf", ("cpf",), ("cpf",)),
                 UniqueKey("email", ("email",), ("email",))),
    arrival=("created_at", "person_id"),
    text_dates=("birth_date",),
)

COURSES = TableSpec(
    name="courses",
    columns=(("course_id", ID), ("course_name", TEXT), ("semesters", INT), ("created_at", TS)),
    own_id=("course_id",),
    required=("course_id", "course_name", "semesters"),
    max_chars={"course_name": 100},
    int_ranges={"semesters": TINYINT},
    defaults={"created_at": LOAD_TIME},
    unique_keys=(UniqueKey("course_id", ("course_id",)),
                 UniqueKey("course_name", ("course_name",), ("course_name",))),
    arrival=("created_at", "course_id"),
)

SUBJECTS = TableSpec(
    name="subjects",
    columns=(("subject_id", ID), ("subject_name", TEXT), ("hours", INT), ("course_id", ID)),
    own_id=("subject_id",),
    required=("subject_id", "subject_name", "hours", "course_id"),
    max_chars={"subject_name": 60},
    int_ranges={"hours": TINYINT},
    unique_keys=(UniqueKey("subject_id", ("subject_id",)),
                 UniqueKey("subject_name_course", ("subject_name", "course_id"), ("subject_name",))),
    foreign_keys=(ForeignKey(("course_id",), "courses", ("course_id",)),),
    arrival=("subject_id",),
)

STUDENTS = TableSpec(
    name="students",
    columns=(("student_id", ID), ("person_id", ID), ("student_no", TEXT), ("status", TEXT),
             ("admitted_on", DATE), ("created_at", TS)),
    own_id=("student_id",),
    required=("student_id", "person_id", "student_no", "admitted_on"),
    max_chars={"student_no": 10},
    enums={"status": STUDENT_STATUS},
    defaults={"status": "ativo", "created_at": LOAD_TIME},
    unique_keys=(UniqueKey("student_id", ("student_id",)),
                 UniqueKey("person_id", ("person_id",)),
                 UniqueKey("student_no", ("student_no",), ("student_no",))),
    foreign_keys=(ForeignKey(("person_id",), "people", ("person_id",)),),
    arrival=("created_at", "student_id"),
)

TEACHERS = TableSpec(
    name="teachers",
    columns=(("teacher_id", ID), ("person_id", ID), ("teacher_no", TEXT), ("qualification", TEXT),
             ("hired_on", DATE), ("created_at", TS)),
    own_id=("teacher_id",),
    required=("teacher_id", "person_id", "teacher_no", "hired_on"),
    max_chars={"teacher_no": 10, "qualification": 100},
    defaults={"created_at": LOAD_TIME},
    unique_keys=(UniqueKey("teacher_id", ("teacher_id",)),
                 UniqueKey("person_id", ("person_id",)),
                 UniqueKey("teacher_no", ("teacher_no",), ("teacher_no",))),
    foreign_keys=(ForeignKey(("person_id",), "people", ("person_id",)),),
    arrival=("created_at", "teacher_id"),
)

ENROLLMENTS = TableSpec(
    name="enrollments",
    columns=(("student_id", ID), ("subject_id", ID), ("enrolled_on", DATE), ("status", TEXT),
             ("created_at", TS)),
    own_id=("student_id", "subject_id"),
    required=("student_id", "subject_id", "enrolled_on"),
    enums={"status": ENROLLMENT_STATUS},
    defaults={"status": "ativa", "created_at": LOAD_TIME},
    unique_keys=(UniqueKey("student_subject", ("student_id", "subject_id")),),
    foreign_keys=(ForeignKey(("student_id",), "students", ("student_id",)),
                  ForeignKey(("subject_id",), "subjects", ("subject_id",))),
    arrival=("created_at",),
)

GRADES = TableSpec(
    name="grades",
    columns=(("grade_id", ID), ("absences", INT), ("student_id", ID), ("subject_id", ID),
             ("final_grade", GRADE)),
    own_id=("grade_id",),
    required=("grade_id", "absences", "student_id", "subject_id"),
    int_ranges={"absences": UNSIGNED_TINYINT},
    value_ranges={"final_grade": GRADE_RANGE},
    defaults={"absences": 0},
    unique_keys=(UniqueKey("grade_id", ("grade_id",)),
                 UniqueKey("grade_per_enrollment", ("student_id", "subject_id"))),
    foreign_keys=(ForeignKey(("student_id", "subject_id"), "enrollments", ("student_id", "subject_id")),),
    arrival=("grade_id",),
)

ASSIGNMENTS = TableSpec(
    name="assignments",
    columns=(("teacher_id", ID), ("subject_id", ID), ("assigned_on", DATE), ("hours", INT),
             ("kind", TEXT)),
    own_id=("teacher_id", "subject_id"),
    required=("teacher_id", "subject_id", "assigned_on", "hours"),
    int_ranges={"hours": UNSIGNED_TINYINT},
    enums={"kind": ASSIGNMENT_KIND},
    defaults={"kind": LEAD},
    unique_keys=(UniqueKey("teacher_subject", ("teacher_id", "subject_id")),),
    foreign_keys=(ForeignKey(("teacher_id",), "teachers", ("teacher_id",)),
                  ForeignKey(("subject_id",), "subjects", ("subject_id",))),
    arrival=None,
)

CONTRACTS = TableSpec(
    name="contracts",
    columns=(("contract_id", ID), ("student_id", ID), ("starts_on", DATE), ("ends_on", DATE),
             ("monthly_fee", MONEY), ("created_at", TS)),
    own_id=("contract_id",),
    required=("contract_id", "student_id", "starts_on", "monthly_fee"),
    defaults={"created_at": LOAD_TIME},
    unique_keys=(UniqueKey("contract_id", ("contract_id",)),),
    foreign_keys=(ForeignKey(("student_id",), "students", ("student_id",)),),
    arrival=None,
)

INSTALLMENTS = TableSpec(
    name="installments",
    columns=(("installment_id", ID), ("contract_id", ID), ("period", DATE), ("due_on", DATE),
             ("amount", MONEY), ("status", TEXT)),
    own_id=("installment_id",),
    required=("installment_id", "contract_id", "period", "due_on", "amount"),
    enums={"status": PAYMENT_STATUS},
    defaults={"status": PENDING},
    unique_keys=(UniqueKey("installment_id", ("installment_id",)),
                 UniqueKey("contract_period", ("contract_id", "period"))),
    foreign_keys=(ForeignKey(("contract_id",), "contracts", ("contract_id",)),),
    arrival=("installment_id",),
)

PAYMENTS = TableSpec(
    name="payments",
    columns=(("payment_id", ID), ("installment_id", ID), ("paid_on", DATE), ("amount_paid", MONEY),
             ("method", TEXT), ("created_at", TS)),
    own_id=("payment_id",),
    required=("payment_id", "installment_id", "paid_on", "amount_paid"),
    enums={"method": PAYMENT_METHOD},
    defaults={"method": "boleto", "created_at": LOAD_TIME},
    unique_keys=(UniqueKey("payment_id", ("payment_id",)),),
    foreign_keys=(ForeignKey(("installment_id",), "installments", ("installment_id",)),),
    arrival=("created_at",),
)

# Parents before children: the order in which a whole dataset is loaded.
LOAD_ORDER = ("people", "courses", "subjects", "students", "teachers", "enrollments", "grades",
              "assignments", "contracts", "installments", "payments")

SPECS: dict[str, TableSpec] = {s.name: s for s in (
    PEOPLE, COURSES, SUBJECTS, STUDENTS, TEACHERS, ENROLLMENTS, GRADES, ASSIGNMENTS, CONTRACTS,
    INSTALLMENTS, PAYMENTS)}


def spec(name: str) -> TableSpec:
    return SPECS[name]
