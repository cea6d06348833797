"""Earthquake feed columns: the written event date and the magnitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def written_date(time: Column) -> Column:
    """The calendar date written at the start of the time text.

    No zone conversion: ``2025-05-01T23:30:00-05:00`` belongs to May 1st.
    NULL for a NULL time or one that does not begin with a real date.
    """
    head = F.substring(time, 1, 10)
    return F.when(time.rlike(_DATE_PREFIX), F.try_to_date(head, "yyyy-MM-dd"))


_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def instant(time: Column) -> Column:
    """The instant of an ISO text with seconds and a zone; NULL for anything else."""
    return F.when(time.rlike(_INSTANT), time.try_cast("timestamp"))


def starts_with_day(time: Column, day: str) -> Column:
    """True when the time text begins with ``day`` (``yyyy-MM-dd``) as written."""
    return time.startswith(day)


def magnitude(mag: Column, strict: bool = True) -> Column:
    """The magnitude text as a 64-bit float.

    ``strict`` raises on text that is not a number, as a typed cast in the
    warehouse does; otherwise such text counts as missing.
    """
    return mag.cast("double") if strict else mag.try_cast("double")


def valid_magnitude_text(mag: Column) -> Column:
    """True when the text, outer white space removed, is a signed decimal with optional exponent."""
    return F.regexp_replace(mag, r"^\s+|\s+$", "").rlike(DECIMAL_TEXT)
