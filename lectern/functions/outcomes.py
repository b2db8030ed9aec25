"""Pass/fail outcome and role flags, with the labels the school's reports print."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels, kept in Portuguese as the office prints them:
# pass / fail for a final result, yes / no for a role flag.
PASS = "Aprovado"
FAIL = "Reprovado"
YES = "Sim"
NO = "Não"

# A student passes with a final grade of at least 6.00 and at most 15 absences,
# both limits inclusive, whatever the subject's hours.
MIN_PASS_GRADE = 6
MAX_ABSENCES = 15


def passed(grade: Column | str = "final_grade", absences: Column | str = "absences",
           min_grade: float = MIN_PASS_GRADE, max_absences: int = MAX_ABSENCES) -> Column:
    """True when both limits are met; false (never null) otherwise, so a null grade fails."""
    g = F.col(grade) if isinstance(grade, str) else grade
    a = F.col(absences) if isinstance(absences, str) else absences
    return F.coalesce((g >= F.lit(min_grade)) & (a <= F.lit(max_absences)), F.lit(False))


def outcome(grade: Column | str = "final_grade", absences: Column | str = "absences",
            min_grade: float = MIN_PASS_GRADE, max_absences: int = MAX_ABSENCES) -> Column:
    """'Aprovado' when the student passed, otherwise 'Reprovado'."""
    return F.when(passed(grade, absences, min_grade, max_absences), F.lit(PASS)).otherwise(F.lit(FAIL))


def role_flag(matched: Column) -> Column:
    """'Sim' when an outer-joined role row matched (its marker is not null), else 'Não'."""
    return F.when(matched.isNotNull(), F.lit(YES)).otherwise(F.lit(NO))
