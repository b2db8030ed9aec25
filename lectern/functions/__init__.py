"""Column expressions shared by the jobs; all are built-in Spark expressions (no Python UDFs)."""

from lectern.functions.text import (
    COLLATION, ci, ci_equals, grouping_keys, plain_spelling, text_length, digits_only, label_of, matches_no_label,
)
from lectern.functions.outcomes import (
    PASS, FAIL, YES, NO, MIN_PASS_GRADE, MAX_ABSENCES, outcome, passed, role_flag,
)
from lectern.functions.dates import iso_date, is_iso_date, month_start, utc_timestamp

__all__ = [
    "COLLATION", "ci", "ci_equals", "grouping_keys", "plain_spelling", "text_length", "digits_only", "label_of", "matches_no_label",
    "PASS", "FAIL", "YES", "NO", "MIN_PASS_GRADE", "MAX_ABSENCES", "outcome", "passed", "role_flag",
    "iso_date", "is_iso_date", "month_start", "utc_timestamp",
]
