"""Fetched documents carried all the way into the fact table, as a stream.

The rows of every accepted request stay in ``document_rows``.  A micro-batch judges
the requests it touches anew and rewrites the facts of every day that their old or
new rows cover, so a later correction also removes what an earlier attempt had
written.  The latest attempts are saved last.  Until then a batch that is run again
starts from the same state, and every write before replaces its own rows; records of
runs are told apart by the time of the fetch and never written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.operators import fetches
from viewhouse.operators.keys import assign_ids, next_id
from viewhouse.schemas import API_RESPONSES
from viewhouse.session import materialize
from viewhouse.sources.warehouse import Warehouse
from viewhouse.streaming.ingest import keep_latest, merge_latest
from viewhouse.streaming.runner import file_stream, run_batches

COUNTS = ["desktop_views", "mobile_web_views", "mobile_app_views", "all_access_views"]
PAGE = ["project", "article"]


def daily_facts(document_rows: DataFrame) -> DataFrame:
    """One row per page and date: that of the latest window, then of the latest hour."""
    latest = F.max(F.struct("start_day", "end_day", "timestamp", *COUNTS)).alias("row")
    return (document_rows.groupBy(*PAGE, F.col("timestamp").cast("date").alias("view_date")).agg(latest)
            .select(*PAGE, "view_date", *[f"row.{name}" for name in COUNTS]))


def _replace_facts(wh: Warehouse, old: DataFrame, new: DataFrame, touched: DataFrame) -> None:
    """Rewrite the facts of all days that ``old`` or ``new`` rows of the touched requests cover."""
    from viewhouse.plans.loads import ensure_pages, lake_ids

    ensure_pages(wh, new.select(F.col("project").alias("project_name"), F.col("article").alias("page_name")).distinct())
    ids = lake_ids(wh).withColumnRenamed("page", "article")
    day = F.col("timestamp").cast("date").alias("view_date")
    days = old.select(*PAGE, day).unionByName(new.select(*PAGE, day)).distinct().transform(materialize)
    other = wh.read("document_rows").join(days.select(*PAGE).distinct(), PAGE, "left_semi").join(touched, fetches.REQUEST, "left_anti")
    facts = daily_facts(other.unionByName(new)).join(days, [*PAGE, "view_date"], "left_semi").join(ids, PAGE)
    gone = days.join(ids, PAGE).select("page_id", "view_date", F.trunc("view_date", "MM").alias("view_month"))
    wh.replace_rows("page_views", facts.select("view_date", "page_id", *COUNTS), ["page_id", "view_date"], deleted=gone)


def _record(wh: Warehouse, verdicts: DataFrame) -> None:
    """Record accepted requests as loads and rejected ones in the quarantine, each fetch once."""
    from viewhouse.plans.loads import request_window

    judged = verdicts.select(F.col("project").alias("project_name"), F.col("article").alias("page_name"), *request_window(),
                             "reason", F.col("fetched_at").alias("finished_at"),
                             F.when(F.col("reason").isNull(), "load").otherwise("ingest").alias("stage"),
                             F.when(F.col("reason").isNull(), "success").otherwise("failed").alias("state"))
    run = ["stage", "project_name", "page_name", "window_start", "window_end", "finished_at"]
    log, held = wh.read("load_log"), wh.read("ingest_quarantine")
    numbered = judged.join(log.select("run_id", *run), run, "left")
    new = assign_ids(numbered.where("run_id is null").drop("run_id"), run, "run_id", next_id(log, "run_id")).transform(materialize)
    known = numbered.where("run_id is not null and reason is not null").select(*new.columns)
    rejected = new.where("reason is not null").unionByName(known).select(
        "run_id", F.col("project_name").alias("project"), F.col("page_name").alias("page"), "window_start", "reason",
        F.col("finished_at").alias("quarantined_at")).join(held.select("run_id"), "run_id", "left_anti").transform(materialize)
    if not rejected.isEmpty():
        wh.append("ingest_quarantine", rejected)
    if not new.isEmpty():
        wh.append("load_log", new)


def load_attempts(wh: Warehouse, attempts: DataFrame) -> None:
    """Bring the facts up to date with some newly arrived fetch attempts."""
    touched = attempts.select(*fetches.REQUEST).distinct().transform(materialize)
    known = wh.read("latest_fetches").join(touched, fetches.REQUEST, "left_semi")
    latest = merge_latest(known, attempts).transform(materialize)
    rows, verdicts = fetches.wide_rows(None, fetches.judged_documents(latest).transform(materialize), request_days=True)
    new = rows.select("project", F.col("page").alias("article"), "start_day", "end_day", "timestamp", *COUNTS).transform(materialize)
    at = latest.groupBy(*fetches.REQUEST).agg(F.max("fetched_at").alias("fetched_at"))
    verdicts = verdicts.join(at, fetches.REQUEST).transform(materialize)
    old = wh.read("document_rows").join(touched, fetches.REQUEST, "left_semi")
    _replace_facts(wh, old, new, touched)
    _record(wh, verdicts)
    wh.replace_rows("document_rows", new, fetches.REQUEST, deleted=touched)
    keep_latest(wh, latest)


def stream_facts(spark: SparkSession, fetch_folder: str, warehouse: Warehouse, checkpoint: str,
                 files_per_batch: int | None = None, until_caught_up: bool = True):
    """Load the documents of new fetch attempts into ``page_views`` as they arrive."""
    attempts = file_stream(spark, fetch_folder, API_RESPONSES, files_per_batch)
    return run_batches(attempts, lambda batch, _: load_attempts(warehouse, batch), checkpoint, until_caught_up=until_caught_up)


def streamed_facts(warehouse: Warehouse) -> DataFrame:
    """The facts of all accepted documents, read back from ``page_views`` with the names of their pages."""
    from viewhouse.plans.loads import lake_ids

    days = warehouse.read("document_rows").select("project", F.col("article").alias("page"),
                                                  F.col("timestamp").cast("date").alias("view_date")).distinct()
    return (warehouse.read("page_views").join(days.join(lake_ids(warehouse), ["project", "page"]), ["page_id", "view_date"])
            .select("project", "page", "view_date", *COUNTS))
