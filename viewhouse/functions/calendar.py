"""Calendar units: truncation, period instants, interval windows and day spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Units a report may group by, as PostgreSQL's date_trunc names them.  The
# input is a date, so every unit finer than a day truncates to the day.
SUB_DAY_UNITS = ("microseconds", "milliseconds", "second", "minute", "hour")
UNITS = SUB_DAY_UNITS + ("day", "week", "month", "quarter", "year",
                         "decade", "century", "millennium")


def check_unit(unit: str) -> str:
    """Normalise a unit name, raising for anything date_trunc would not accept."""
    name = str(unit).strip().lower()
    if name not in UNITS:
        raise ValueError(f"unknown calendar unit {unit!r}; expected one of {', '.join(UNITS)}")
    return name


def _year_start(year: Column) -> Column:
    return F.make_date(year.cast("int"), F.lit(1), F.lit(1))


def period_start(unit: str, day: Column | str) -> Column:
    """First day (a date) of the calendar ``unit`` containing ``day``.

    Weeks start on Monday; decades start in years ending in 0, centuries in
    years ending in 01 and millennia in years ending in 001.
    """
    unit = check_unit(unit)
    day = F.col(day) if isinstance(day, str) else day
    day = day.cast("date")
    if unit in SUB_DAY_UNITS or unit == "day":
        return day
    if unit in ("week", "month", "quarter", "year"):
        return F.trunc(day, unit)
    year = F.year(day)
    if unit == "decade":
        return _year_start(year - F.pmod(year, F.lit(10)))
    if unit == "century":
        return _year_start(F.floor((year - 1) / F.lit(100)) * 100 + 1)
    return _year_start(F.floor((year - 1) / F.lit(1000)) * 1000 + 1)


def utc_midnight(day: Column | str) -> Column:
    """The instant at 00:00 UTC of a date, whatever the session time zone."""
    day = F.col(day) if isinstance(day, str) else day
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def to_date_value(value: dt.date | str, pattern: str | None = None) -> dt.date:
    """Coerce a report bound to a date: a date, ISO text, or text in ``pattern``.

    ``pattern`` uses Python strptime codes, e.g. ``%d.%m.%Y`` for dotted dates.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if pattern:
        return dt.datetime.strptime(value.strip(), pattern).date()
    return dt.date.fromisoformat(value.strip())


def day_spine(spark: SparkSession, first: dt.date | str, last: dt.date | str,
              name: str = "day") -> DataFrame:
    """One row per calendar day from ``first`` to ``last``, both included."""
    first, last = to_date_value(first), to_date_value(last)
    if last < first:
        return spark.range(0).select(F.lit(first).cast("date").alias(name)).limit(0)
    days = (last - first).days + 1
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def month_starts(first: Column, last: Column) -> Column:
    """Array of month starts from the month of ``first`` to that of ``last``."""
    return F.sequence(F.trunc(first, "MM"), F.trunc(last, "MM"), F.expr("INTERVAL 1 MONTH"))


def month_windows(df: DataFrame, first: Column, last_start: Column,
                  start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Explode each row into monthly windows [start, next month's start).

    Windows run from the month of ``first`` through the month of
    ``last_start``; rows where ``first`` is after ``last_start`` get none.
    """
    months = F.when(F.trunc(first, "MM") <= F.trunc(last_start, "MM"),
                    month_starts(first, last_start)).otherwise(F.array().cast("array<date>"))
    return (df.withColumn(start, F.explode(months))
              .withColumn(end, F.add_months(F.col(start), 1)))


def last_finished_month(until: dt.date | str) -> dt.date:
    """Start of the last monthly window that ends on or before ``until``.

    A window starting on the 1st of month m ends on the 1st of m + 1, so the
    last finished one starts a month before the 1st on or before ``until``.
    """
    month = to_date_value(until).replace(day=1)
    return (month - dt.timedelta(days=1)).replace(day=1)


def compact_day(day: Column) -> Column:
    """A date as ``yyyyMMdd`` text, as the view API expects."""
    return F.date_format(day, "yyyyMMdd")
