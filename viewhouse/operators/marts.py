"""Daily earthquake marts: event counts and mean magnitudes per written date.

An event's day is the calendar date written at the start of its time text,
with no zone conversion.  Every delivered row counts, re-deliveries and
revisions included, as the marts have always counted them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.functions.calendar import day_spine, to_date_value, utc_midnight
from viewhouse.functions.events import instant, magnitude, valid_magnitude_text, written_date


def dated(events: DataFrame) -> DataFrame:
    """Events with their written ``date`` (NULL for a missing or undated time)."""
    return events.withColumn("date", written_date(F.col("time")))


def in_written_days(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Events whose time text begins with a date from ``first`` to ``last``.

    A plain text range on ``time`` is added first: ISO dates sort as text,
    so Parquet row groups outside the days are skipped at the scan.
    """
    upper = (last + dt.timedelta(days=1)).isoformat()
    near = events.where((F.col("time") >= F.lit(first.isoformat())) & (F.col("time") < F.lit(upper)))
    return dated(near).where(F.col("date").between(F.lit(first), F.lit(last)))


def count_by_day(events: DataFrame) -> DataFrame:
    """Rows per written date; NULL-dated rows form one group."""
    return dated(events).groupBy("date").agg(F.count(F.lit(1)).alias("count"))


def avg_by_day(events: DataFrame, strict: bool = True) -> DataFrame:
    """Mean magnitude per written date over non-NULL magnitudes."""
    return dated(events).groupBy("date").agg(F.avg(magnitude(F.col("mag"), strict)).alias("avg"))


def day_stats(events: DataFrame, strict: bool = True) -> DataFrame:
    """Count and mean magnitude per written date, in one pass."""
    return dated(events).groupBy("date").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(magnitude(F.col("mag"), strict)).alias("avg"))


def refreshed(mart: DataFrame, recomputed: DataFrame) -> DataFrame:
    """The mart after replacing the recomputed dates (other rows unchanged)."""
    kept = mart.join(recomputed.select("date"), "date", "left_anti")
    return kept.unionByName(recomputed)


def late_event_days(events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Distinct written dates of rows that arrived after ``cutoff``."""
    late = dated(events.where(F.col("ingested_at") > F.lit(cutoff)))
    return late.where(F.col("date").isNotNull()).select("date").distinct()


def events_of_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Every event row whose time text begins with ``day`` as written."""
    day = to_date_value(day).isoformat()
    return events.where(F.col("time").startswith(day))


def stale_days(events: DataFrame, counts: DataFrame, avgs: DataFrame,
               tolerance: float = 1e-9) -> DataFrame:
    """Mart dates whose stored count or mean differs from the events.

    Only the dates the marts hold are recomputed: those dates are a
    calendar-bounded set, joined to the per-day aggregate of the events.
    """
    mart = counts.select("date", F.col("count").alias("mart_count")).join(
        avgs.select("date", F.col("avg").alias("mart_avg")), "date", "full")
    actual = day_stats(events, strict=False).where(F.col("date").isNotNull())
    both = mart.join(actual, "date", "left").select(
        "date", "mart_count",
        F.coalesce(F.col("count"), F.lit(0)).alias("actual_count"),
        "mart_avg", F.col("avg").alias("actual_avg"))
    m, a = F.col("mart_avg"), F.col("actual_avg")
    avg_differs = (F.when(m.isNull() & a.isNull(), F.lit(False))
                   .when(m.isNull() | a.isNull(), F.lit(True))
                   .otherwise(F.abs(m - a) > F.lit(tolerance) * F.greatest(F.abs(m), F.abs(a))))
    count_differs = ~F.col("mart_count").eqNullSafe(F.col("actual_count"))
    return both.where(count_differs | avg_differs)


def days_ready(events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Per day in [first, last]: rows, rows that arrived late, last arrival.

    A row is late when it arrived on or after 00:00 UTC of the second day
    after its date.  Days without rows are listed with zero rows.
    """
    first, last = to_date_value(first), to_date_value(last)
    spine = day_spine(events.sparkSession, first, last, "day")
    rows = in_written_days(events, first, last)
    late = F.col("ingested_at") >= utc_midnight(F.date_add(F.col("date"), 2))
    per_day = rows.groupBy(F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max("ingested_at").alias("last_ingested_at"))
    return spine.join(per_day, "day", "left").select(
        "day", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"), "last_ingested_at")


def repeated_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies told from revisions.

    Two-level aggregation: identical rows collapse first (map-side, so exact
    re-deliveries of a hot event cost little), then rows per event id.
    """
    columns = events.columns
    copies = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    per_event = copies.groupBy("event_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("mag").alias("distinct_mags"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return per_event.where(F.col("rows") > 1)


def invalid_event_rows(events: DataFrame) -> DataFrame:
    """Rows the marts cannot place or average, counted by first broken rule."""
    time, mag = F.col("time"), F.col("mag")
    rule = (F.when(time.isNull(), F.lit("null_time"))
            .when(written_date(time).isNull(), F.lit("bad_time"))
            .when(mag.isNotNull() & ~valid_magnitude_text(mag), F.lit("bad_mag")))
    judged = events.select(rule.alias("rule")).where(F.col("rule").isNotNull())
    return judged.groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


def judged_events(events: DataFrame) -> DataFrame:
    """Event rows with ``reason``: why a row cannot be used, or NULL."""
    time, mag = F.col("time"), F.col("mag")
    return events.withColumn("reason", F.when(time.isNotNull() & instant(time).isNull(), "bad_time")
                             .when(mag.isNotNull() & ~valid_magnitude_text(mag), "bad_mag"))


def current_events(judged: DataFrame) -> DataFrame:
    """The current version of every event, typed, with its number of different versions.

    That is one whole usable row: the latest updated, then the latest to arrive, then
    the greatest column by column, NULL being least.  Equal rows collapse before
    they are shuffled, so re-deliveries neither count nor cost.
    """
    columns = [name for name in judged.columns if name != "reason"]
    usable = judged.where(F.col("reason").isNull()).select(*columns).distinct()
    order = ["updated", "ingested_at", *[c for c in columns if c not in ("event_id", "updated", "ingested_at")]]
    current = usable.groupBy("event_id").agg(F.max(F.struct(*order)).alias("row"), F.count("*").alias("versions"))
    rest = [F.col(f"row.{c}").alias(c) for c in columns if c not in ("event_id", "time", "mag")]
    return current.select("event_id", instant(F.col("row.time")).alias("event_time"),
                          written_date(F.col("row.time")).alias("event_date"),
                          magnitude(F.col("row.mag")).alias("mag"), *rest, "versions")


def current_day_stats(current: DataFrame, days: DataFrame) -> DataFrame:
    """Count and mean magnitude of the current events of each of ``days`` (column ``day``)."""
    return (current.join(days.select(F.col("day").alias("event_date")), "event_date", "left_semi")
            .groupBy(F.col("event_date").alias("date")).agg(F.count("*").alias("count"), F.avg("mag").alias("avg")))
