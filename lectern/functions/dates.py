"""Date helpers: strict parsing of form text and calendar bucketing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c: Column | str) -> Column:
    """Text of the form yyyy-MM-dd naming a real calendar date, as a date; else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def is_iso_date(c: Column | str) -> Column:
    """True when the text is a well-formed, real yyyy-MM-dd date; null for null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), iso_date(col).isNotNull())


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")


def utc_timestamp(value: str | datetime) -> Column:
    """A timestamp literal for an instant given in UTC, whatever the session time zone."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        value = value.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(f"{value}Z").cast("timestamp")
