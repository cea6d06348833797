"""Catch-up jobs: fetch what is tracked, then ingest and load every pending window.

Progress lives in ``load_log``: a window counts as ingested or loaded once a
success row for it exists, so a stopped run resumes where it stopped and a
finished window is never redone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.functions.calendar import compact_day, to_date_value
from viewhouse.operators import fetches, intervals
from viewhouse.operators.keys import assign_ids, next_id
from viewhouse.plans.audits import REQUEST_VERDICTS_SQL, TRACKED_PAGES_CTE
from viewhouse.plans.common import prepare, warehouse_for
from viewhouse.plans.loads import (INGESTED_LAKE_ROWS_SQL, accepted_windows, ingest_documents, quarantine_requests, record_runs,
                                   replace_facts_from_lake, write_lake)
from viewhouse.sources import http
from viewhouse.sources.warehouse import Warehouse
from viewhouse.session import materialize

CATCH_UP_UNTIL = dt.date(2026, 1, 5)
FETCH_UNTIL = dt.date(2026, 1, 1)
SCHEDULED_MONTH = dt.date(2025, 12, 1)


def fetch_tracked_documents(spark: SparkSession, root: str, base_url: str,
                            warehouse: Warehouse | None = None, until=FETCH_UNTIL,
                            concurrency: int = 8, timeout: float = 30.0) -> DataFrame:
    """Fetch one document per tracked page, channel and finished month.

    Every attempt is appended to the warehouse's fetch table,
    ``api_responses``, under new fetch ids, so the next ingest or catch-up
    run parses it (the latest attempt per request and channel counts).
    Returns the appended attempts.
    """
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    keys = intervals.request_keys(wh.read("watchlist"), until).select(
        F.col("project_name").alias("project"), F.col("page_name").alias("article"),
        "access", "start_day", "end_day", "url")
    fetched = http.fetch_documents(keys, base_url, concurrency, timeout).transform(materialize)
    request = ["project", "article", "access", "start_day", "end_day"]
    numbered = assign_ids(fetched, request + ["fetched_at"], "fetch_id",
                          next_id(wh.read("api_responses"), "fetch_id"))
    attempts = numbered.select(
        "fetch_id", "project", "article", "access", F.lit("all-agents").alias("agent"),
        F.lit("daily").alias("granularity"), "start_day", "end_day", "fetched_at",
        "http_status", "body").transform(materialize)
    wh.append("api_responses", attempts)
    return attempts


def _window_requests(windows: DataFrame) -> DataFrame:
    return windows.select(F.col("project_name").alias("project"),
                          F.col("page_name").alias("article"),
                          compact_day(F.col("window_start")).alias("start_day"),
                          compact_day(F.col("window_end")).alias("end_day"))


def run_monthly_interval(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                         month=SCHEDULED_MONTH) -> DataFrame:
    """Run one scheduled month: ingest and load the tracked pages still to do.

    Returns a row per such page: ``outcome`` is ``missing`` when a channel was
    never fetched, ``rejected`` when a document is unusable (its reason is in
    ``ingest_quarantine``), else ``loaded`` with the number of facts and their
    total views.  A success is recorded only once the facts are written, and all
    writes replace what they wrote before, so a run that stopped anywhere can be
    repeated.  Pages already done are left alone.
    """
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    start = to_date_value(month).replace(day=1)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    page = ["project_name", "page_name"]
    watched = wh.read("watchlist").where(F.col("tracked_from") < F.lit(end))
    done = intervals.successes(wh.read("load_log"), "ingest").where(F.col("window_start") == F.lit(start))
    pending = (intervals.tracked_pages(watched).select(*page).join(done.select(*page), page, "left_anti")
               .transform(materialize))

    requests = _window_requests(pending.withColumns({"window_start": F.lit(start), "window_end": F.lit(end)}))
    rows, verdicts = write_lake(wh, wh.read("api_responses").join(requests, fetches.REQUEST, "left_semi"))
    replace_facts_from_lake(wh, rows)
    loaded = accepted_windows(verdicts).transform(materialize)
    record_runs(wh, loaded, "load")
    record_runs(wh, loaded, "ingest")
    quarantine_requests(wh, verdicts)

    found = rows.groupBy(F.col("project").alias("project_name"), F.col("page").alias("page_name")).agg(
        F.count("*").alias("rows"), F.sum("all_access_views").alias("views"))
    judged = verdicts.select(F.col("project").alias("project_name"), F.col("article").alias("page_name"),
                             F.coalesce("reason", F.lit("")).alias("reason"))
    report = pending.join(judged, page, "left").join(found, page, "left")
    outcome = (F.when(F.col("reason").isNull() | (F.col("reason") == "missing_channel"), "missing")
               .when(F.col("reason") != "", "rejected").otherwise("loaded"))
    return report.select(*page, outcome.alias("outcome"),
                         F.when(F.col("reason") == "", F.coalesce("rows", F.lit(0))).alias("fact_rows"),
                         F.col("views").alias("total_views"))


def catch_up_all_intervals(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                           until=CATCH_UP_UNTIL) -> DataFrame:
    """Ingest every pending tracked window from the fetched documents, then load
    every ingested window the lake holds into the facts; record each completion.

    A window ingested in an earlier run that has no lake rows is not marked
    loaded - its lake partition is missing - and stays listed as ready to load.
    One ingested just now without a row had no views: it counts as loaded.  Returns one
    row per stage with the windows completed and rows written in this run.
    Running it again right away completes nothing.
    """
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)

    pending = intervals.pending_ingest(wh.read("watchlist"), wh.read("load_log"), until)
    responses = wh.read("api_responses").join(_window_requests(pending), fetches.REQUEST, "left_semi")
    rows, ingested = ingest_documents(wh, responses)

    lake_keys = ["project", "page", "window_start"]
    raw = wh.read("raw_views")
    in_lake = raw.select(F.col("project").alias("project_name"), F.col("page").alias("page_name"),
                         "window_start").distinct()
    ready = (intervals.ready_to_load(wh.read("load_log"))
             .join(in_lake.unionByName(ingested.select(*in_lake.columns)),
                   ["project_name", "page_name", "window_start"], "left_semi")
             .transform(materialize))
    lake = raw.join(ready.select(F.col("project_name").alias("project"),
                                 F.col("page_name").alias("page"), "window_start"),
                    lake_keys, "left_semi")
    latest = replace_facts_from_lake(wh, lake)
    record_runs(wh, ready, "load")

    parts = [ingested.select(F.lit("ingest").alias("stage"), F.lit(1).alias("w"), F.lit(0).alias("r")),
             rows.select(F.lit("ingest").alias("stage"), F.lit(0).alias("w"), F.lit(1).alias("r")),
             ready.select(F.lit("load").alias("stage"), F.lit(1).alias("w"), F.lit(0).alias("r")),
             latest.select(F.lit("load").alias("stage"), F.lit(0).alias("w"), F.lit(1).alias("r")),
             wh.spark.createDataFrame([("ingest", 0, 0), ("load", 0, 0)], "stage string, w int, r int")]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    return counted.groupBy("stage").agg(F.sum("w").cast("long").alias("windows"),
                                        F.sum("r").cast("long").alias("rows"))


# ---------------------------------------------------------------------------
# The same result stated in SQL over the source tables, used as a test.

MONTHLY_OUTCOMES_SQL = f"""
WITH {TRACKED_PAGES_CTE.strip()},
pending AS (
    SELECT project_name, page_name FROM tracked t WHERE tracked_from < DATE '2026-01-01'
      AND NOT EXISTS (SELECT 1 FROM load_log l WHERE l.stage = 'ingest' AND l.state = 'success'
                      AND l.project_name = t.project_name AND l.page_name = t.page_name AND l.window_start = DATE '2025-12-01')
),
verdicts AS (SELECT * FROM ({REQUEST_VERDICTS_SQL}) WHERE start_day = '20251201' AND end_day = '20260101'),
lake AS (
    SELECT project, page, count(*) AS n, sum(all_access_views) AS views FROM ({INGESTED_LAKE_ROWS_SQL})
    WHERE window_start = DATE '2025-12-01' GROUP BY ALL
)
SELECT project_name, page_name,
       CASE WHEN v.project IS NULL OR v.channels < 3 THEN 'missing' WHEN v.reason IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
       CASE WHEN v.channels = 3 AND v.reason IS NULL THEN coalesce(l.n, 0) END AS fact_rows, l.views AS total_views
FROM pending LEFT JOIN verdicts v ON v.project = project_name AND v.article = page_name
LEFT JOIN lake l ON l.project = project_name AND l.page = page_name
"""
