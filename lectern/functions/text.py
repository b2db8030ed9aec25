"""Text comparison under the school database's collation.

Names, tax numbers, e-mails and status labels are compared ignoring case, accents
and trailing spaces.  Spark's ``UNICODE_CI_AI_RTRIM`` collation has exactly those
three properties and works in equality, grouping, sorting and hash joins, so the
jobs keep raw strings and apply the collation only where they compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI_RTRIM"

_ACCENTED, _PLAIN = "áàâãäéèêëíìîïóòôõöúùûüçñ", "aaaaaeeeeiiiiooooouuuucn"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The value under the case-, accent- and trailing-space-insensitive collation."""
    return F.collate(_col(c), COLLATION)


def plain_spelling(c: Column | str) -> Column:
    """The lower-case ASCII text that equals the value under the collation; null where none is found.

    Two values with a plain spelling are equal under the collation exactly when their plain
    spellings are the same text.
    """
    plain = F.translate(_col(c), _ACCENTED + _ACCENTED.upper(), _PLAIN + _PLAIN.upper())
    return (F.when(~_col(c).rlike("[^ -~]"), F.lower(F.rtrim(_col(c))))  # most values: nothing to translate
            .when(~plain.rlike("[^ -~]") & (ci(plain) == ci(c)), F.lower(F.rtrim(plain))))


def grouping_keys(df: DataFrame, columns: Iterable[str]) -> dict[str, Column]:
    """For each text column of ``df``, an expression that is equal where values are equal under the collation.

    Grouping collated text sorts it with slow comparisons.  A column whose values all have a
    plain spelling is grouped by that instead, which takes one pass over the column to find out.
    """
    columns = list(dict.fromkeys(columns))
    if not columns:
        return {}
    others = df.agg(*[F.count_if(F.col(c).isNotNull() & plain_spelling(c).isNull()) for c in columns]).first()
    return {c: ci(c) if n else plain_spelling(c) for c, n in zip(columns, others)}


def ci_equals(c: Column | str, text: str) -> Column:
    """True when the value equals ``text`` under the collation; null for a null value."""
    return ci(c) == F.lit(text)


def text_length(c: Column | str) -> Column:
    """Length in Unicode characters, trailing spaces not counted."""
    return F.char_length(F.rtrim(_col(c)))


def digits_only(c: Column | str) -> Column:
    """The value with every non-digit removed (a formatted CPF becomes its 11 digits)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def label_of(c: Column | str, labels: Iterable[str]) -> Column:
    """The declared label the raw value stands for, or null.

    A raw value stands for a label when it equals it under the collation, so
    'PAGO', 'Pago ' and 'cartão' become 'pago' and 'cartao'.  Null for null
    input and for values that match no label.
    """
    labels = list(labels)
    expr = F.when(_col(c).isin(labels), _col(c))  # spelled as declared: no slow comparison
    for label in labels:
        expr = expr.when(ci_equals(c, label), F.lit(label))
    return expr


def matches_no_label(c: Column | str, labels: Iterable[str]) -> Column:
    """True for a non-null raw value that stands for none of the labels."""
    return _col(c).isNotNull() & label_of(c, labels).isNull()
