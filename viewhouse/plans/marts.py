"""Daily earthquake mart jobs: rebuild, refresh, late-event refresh and audits.

The marts live in the warehouse partitioned by month; a refresh rewrites only
the months of the days it recomputes, replacing exactly those dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.functions.calendar import to_date_value
from viewhouse.operators import intervals, marts
from viewhouse.plans.common import prepare, warehouse_for
from viewhouse.sources.tables import read_table
from viewhouse.sources.warehouse import Warehouse
from viewhouse.session import materialize

REFRESH_FIRST = dt.date(2025, 12, 1)
REFRESH_LAST = dt.date(2025, 12, 31)
LATE_CUTOFF = dt.datetime(2025, 12, 20, 0, 0, 0, tzinfo=dt.timezone.utc)
MART_START = dt.date(2025, 5, 1)
MART_LAST = dt.date(2025, 12, 31)
SLICE_DAY = dt.date(2025, 6, 15)


def rebuild_count_mart(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the daily count mart from the whole event history."""
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    wh.overwrite("quake_day_counts", marts.count_by_day(wh.read("quake_events")))
    return wh.read("quake_day_counts")


def rebuild_avg_mart(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the daily mean-magnitude mart from the whole event history."""
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    wh.overwrite("quake_day_avgs", marts.avg_by_day(wh.read("quake_events")))
    return wh.read("quake_day_avgs")


def _refresh(spark, root, warehouse, mart, compute, first, last) -> DataFrame:
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    first, last = to_date_value(first), to_date_value(last)
    days = marts.in_written_days(wh.read("quake_events"), first, last)
    recomputed = compute(days.drop("date"))
    wh.replace_rows(mart, recomputed, ["date"])
    return wh.read(mart)


def refresh_count_mart(spark: SparkSession, root: str, first=REFRESH_FIRST, last=REFRESH_LAST,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute the counts of the days from ``first`` to ``last`` and replace them."""
    return _refresh(spark, root, warehouse, "quake_day_counts", marts.count_by_day, first, last)


def refresh_avg_mart(spark: SparkSession, root: str, first=REFRESH_FIRST, last=REFRESH_LAST,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute the mean magnitudes of the days from ``first`` to ``last``."""
    return _refresh(spark, root, warehouse, "quake_day_avgs", marts.avg_by_day, first, last)


def refresh_marts_for_late_events(spark: SparkSession, root: str, cutoff=LATE_CUTOFF,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute both marts for the days touched by rows that arrived after ``cutoff``."""
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    events = wh.read("quake_events")
    affected = marts.late_event_days(events, cutoff)
    rows = marts.dated(events).join(affected, "date", "left_semi").drop("date")
    stats = marts.day_stats(rows).transform(materialize)
    wh.replace_rows("quake_day_counts", stats.select("date", "count"), ["date"])
    wh.replace_rows("quake_day_avgs", stats.select("date", "avg"), ["date"])
    return stats


def load_quake_events(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the event feed into a typed table with the current version of each event.

    Unusable rows go to ``rejected_events`` with a reason.  Both tables follow from
    the feed alone, so a second run on the same feed changes nothing.
    """
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    judged = marts.judged_events(wh.read("quake_events"))
    wh.overwrite("rejected_events", judged.where("reason is not null").distinct())
    wh.overwrite("current_events", marts.current_events(judged))
    return wh.read("current_events")


def run_daily_marts(spark: SparkSession, root: str, first=MART_START, last=MART_LAST,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Load the events, then bring both marts up to date for the days whose upstream load succeeded.

    Returns both marts side by side; ``refreshed`` marks the dates of this run.
    Other dates keep their rows, and so does a day without events.
    """
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    events = load_quake_events(spark, root, wh)
    days = intervals.ready_days(wh.read("load_log"), first, last)
    stats = marts.current_day_stats(events, days).transform(materialize)
    wh.replace_rows("quake_day_counts", stats.select("date", "count"), ["date"])
    wh.replace_rows("quake_day_avgs", stats.select("date", "avg"), ["date"])
    both = wh.read("quake_day_counts").join(wh.read("quake_day_avgs"), "date", "full")
    new = stats.select("date", F.lit(True).alias("refreshed"))
    return both.join(new, "date", "left").select("date", "count", "avg", F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


def stale_mart_days(spark: SparkSession, root: str) -> DataFrame:
    """Mart dates whose stored values differ from the event table."""
    prepare(spark)
    events, counts, avgs = (read_table(spark, root, n) for n in
                            ("quake_events", "quake_day_counts", "quake_day_avgs"))
    return marts.stale_days(events, counts, avgs)


def quake_day_events(spark: SparkSession, root: str, day=SLICE_DAY) -> DataFrame:
    """The event rows of one written day, the slice a daily refresh reads."""
    prepare(spark)
    return marts.events_of_day(read_table(spark, root, "quake_events"), day)


def check_unique_quake_events(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once."""
    prepare(spark)
    return marts.repeated_events(read_table(spark, root, "quake_events"))


def invalid_quake_rows(spark: SparkSession, root: str) -> DataFrame:
    """Counts of event rows the marts cannot place or average, by rule."""
    prepare(spark)
    return marts.invalid_event_rows(read_table(spark, root, "quake_events"))


def mart_days_ready(spark: SparkSession, root: str, first=MART_START, last=MART_LAST) -> DataFrame:
    """Finished mart days with their row counts and late arrivals."""
    prepare(spark)
    return marts.days_ready(read_table(spark, root, "quake_events"), first, last)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables, used as tests.

EVENT_DATE_SQL = ("CASE WHEN regexp_matches(time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "THEN TRY_CAST(substr(time, 1, 10) AS DATE) END")

DAILY_EVENT_COUNTS_SQL = f"""
SELECT {EVENT_DATE_SQL} AS date, count(*) AS count FROM quake_events GROUP BY 1
"""

DAILY_MEAN_MAGNITUDES_SQL = f"""
SELECT {EVENT_DATE_SQL} AS date, avg(CAST(mag AS DOUBLE)) AS avg FROM quake_events GROUP BY 1
"""

DECEMBER_REFRESHED_COUNTS_SQL = f"""
WITH fresh AS (
    SELECT {EVENT_DATE_SQL} AS date, count(*) AS count FROM quake_events
    WHERE {EVENT_DATE_SQL} BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY 1
)
SELECT * FROM fresh
UNION ALL
SELECT date, count FROM quake_day_counts WHERE date NOT IN (SELECT date FROM fresh)
"""

DECEMBER_REFRESHED_MEANS_SQL = f"""
WITH fresh AS (
    SELECT {EVENT_DATE_SQL} AS date, avg(CAST(mag AS DOUBLE)) AS avg FROM quake_events
    WHERE {EVENT_DATE_SQL} BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' GROUP BY 1
)
SELECT * FROM fresh
UNION ALL
SELECT date, avg FROM quake_day_avgs WHERE date NOT IN (SELECT date FROM fresh)
"""

LATE_EVENT_DAY_STATS_SQL = f"""
WITH affected AS (
    SELECT DISTINCT {EVENT_DATE_SQL} AS date FROM quake_events
    WHERE ingested_at > TIMESTAMPTZ '2025-12-20 00:00:00+00' AND {EVENT_DATE_SQL} IS NOT NULL
)
SELECT {EVENT_DATE_SQL} AS date, count(*) AS count, avg(CAST(mag AS DOUBLE)) AS avg
FROM quake_events WHERE {EVENT_DATE_SQL} IN (SELECT date FROM affected) GROUP BY 1
"""

STALE_MART_DAYS_SQL = f"""
WITH actual AS (
    SELECT {EVENT_DATE_SQL} AS date, count(*) AS n, avg(TRY_CAST(mag AS DOUBLE)) AS m
    FROM quake_events GROUP BY 1
),
mart AS (
    SELECT coalesce(c.date, a.date) AS date, c.count AS mart_count, a.avg AS mart_avg
    FROM quake_day_counts c FULL JOIN quake_day_avgs a ON c.date = a.date
),
joined AS (
    SELECT m.date, m.mart_count, coalesce(x.n, 0) AS actual_count, m.mart_avg, x.m AS actual_avg
    FROM mart m LEFT JOIN actual x ON x.date = m.date
)
SELECT * FROM joined
WHERE mart_count IS DISTINCT FROM actual_count
   OR (mart_avg IS NULL) <> (actual_avg IS NULL)
   OR abs(mart_avg - actual_avg) > 1e-9 * greatest(abs(mart_avg), abs(actual_avg))
"""

EVENTS_OF_JUNE_15_SQL = """
SELECT * FROM quake_events WHERE starts_with(time, '2025-06-15')
"""

REPEATED_EVENT_IDS_SQL = """
WITH copies AS (SELECT *, count(*) AS c FROM quake_events GROUP BY ALL)
SELECT event_id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       count(DISTINCT mag) AS distinct_mags,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM copies GROUP BY event_id HAVING sum(c) > 1
"""

UNPLACEABLE_EVENT_ROWS_SQL = f"""
SELECT rule, count(*) AS rows FROM (
    SELECT CASE WHEN time IS NULL THEN 'null_time'
                WHEN {EVENT_DATE_SQL} IS NULL THEN 'bad_time'
                WHEN mag IS NOT NULL AND NOT regexp_matches(regexp_replace(mag, '^\\s+|\\s+$', '', 'g'),
                     '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'bad_mag'
           END AS rule
    FROM quake_events)
WHERE rule IS NOT NULL GROUP BY rule
"""

MART_DAYS_READY_SQL = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-05-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
),
ev AS (SELECT {EVENT_DATE_SQL} AS date, ingested_at FROM quake_events)
SELECT d.day, count(e.date) AS rows,
       count(e.date) FILTER (WHERE e.ingested_at >= timezone('UTC', CAST(d.day + 2 AS TIMESTAMP))) AS late_rows,
       max(e.ingested_at) AS last_ingested_at
FROM days d LEFT JOIN ev e ON e.date = d.day GROUP BY d.day
"""

USABLE_EVENTS_CTE = r"""
usable AS (
    SELECT DISTINCT * FROM quake_events
    WHERE (time IS NULL OR (regexp_full_match(time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                            AND TRY_CAST(time AS TIMESTAMPTZ) IS NOT NULL))
      AND (mag IS NULL OR regexp_full_match(trim(mag), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))
),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS versions,
           row_number() OVER (PARTITION BY event_id ORDER BY updated DESC NULLS LAST, ingested_at DESC NULLS LAST,
               time DESC NULLS LAST, mag DESC NULLS LAST, mag_type DESC NULLS LAST, place DESC NULLS LAST,
               latitude DESC NULLS LAST, longitude DESC NULLS LAST, depth_km DESC NULLS LAST, net DESC NULLS LAST,
               status DESC NULLS LAST) AS place_in_event
    FROM usable
)
"""

CURRENT_EVENTS_SQL = f"""
WITH {USABLE_EVENTS_CTE.strip()}
SELECT event_id, CAST(time AS TIMESTAMPTZ) AS event_time, CAST(left(time, 10) AS DATE) AS event_date,
       CAST(mag AS DOUBLE) AS mag, mag_type, place, latitude, longitude, depth_km, net, status, updated, ingested_at, versions
FROM versions WHERE place_in_event = 1
"""

DAILY_MARTS_AFTER_RUN_SQL = f"""
WITH {USABLE_EVENTS_CTE.strip()},
days AS (
    SELECT DISTINCT CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT window_start, window_end FROM load_log WHERE stage = 'load' AND state = 'success') w,
         unnest(generate_series(DATE '2025-05-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS s(d)
    WHERE d >= window_start AND d < window_end
),
fresh AS (
    SELECT CAST(left(time, 10) AS DATE) AS date, count(*) AS count, avg(CAST(mag AS DOUBLE)) AS avg
    FROM versions WHERE place_in_event = 1 AND CAST(left(time, 10) AS DATE) IN (SELECT day FROM days) GROUP BY 1
),
kept AS (
    SELECT date, c.count, a.avg FROM quake_day_counts c FULL JOIN quake_day_avgs a USING (date)
    WHERE date NOT IN (SELECT date FROM fresh)
)
SELECT date, count, avg, true AS refreshed FROM fresh UNION ALL SELECT date, count, avg, false FROM kept
"""
