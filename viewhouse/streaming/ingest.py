"""Fetched documents turned into lake rows as a stream of fetch attempts.

Attempts that were the latest of their request and channel when they arrived are
kept in the warehouse table ``latest_fetches``.  Each micro-batch adds its own to
that table, so the documents known before are never written again.  It re-judges only the requests it touched and rewrites their lake rows.  The
verdict of every request is kept in ``request_verdicts``, replaced per
request; rows with a reason are the stream's quarantine.  Every write is
keyed, so a micro-batch replayed after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.operators import fetches
from viewhouse.schemas import API_RESPONSES
from viewhouse.sources.warehouse import Warehouse
from viewhouse.streaming.runner import file_stream, run_batches
from viewhouse.session import materialize

LATEST_FIELDS = fetches.REQUEST + ["access", "fetched_at", "fetch_id", "http_status", "body"]


def merge_latest(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Latest attempt per (request, access) over what was known and what arrived."""
    both = known.select(*LATEST_FIELDS).unionByName(arrived.select(*LATEST_FIELDS))
    best = both.groupBy(*fetches.REQUEST, "access").agg(
        F.max(F.struct("fetched_at", "fetch_id", "http_status", "body")).alias("latest"))
    return best.select(*fetches.REQUEST, "access",
                       *[F.col(f"latest.{f}").alias(f) for f in ("fetched_at", "fetch_id",
                                                                  "http_status", "body")])


def keep_latest(warehouse: Warehouse, latest: DataFrame) -> None:
    """Add the latest attempts that ``latest_fetches`` doesn't hold yet; a replayed batch adds none."""
    attempt = fetches.REQUEST + ["access", "fetched_at", "fetch_id"]
    held = warehouse.read("latest_fetches").select(*attempt)
    warehouse.append("latest_fetches", latest.join(held, attempt, "left_anti"))


def stream_ingest(spark: SparkSession, fetch_folder: str, warehouse: Warehouse, checkpoint: str,
                  files_per_batch: int | None = None, until_caught_up: bool = True):
    """Rewrite the lake rows of every request a new attempt arrives for."""

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select(*fetches.REQUEST).distinct().transform(materialize)
        known = warehouse.read("latest_fetches").join(touched, fetches.REQUEST, "left_semi")
        latest = merge_latest(known, batch).transform(materialize)
        keep_latest(warehouse, latest)
        rows, verdicts = fetches.wide_rows(None, fetches.judged_documents(latest).transform(materialize))
        verdicts = verdicts.transform(materialize)
        rows = rows.transform(materialize)
        gone = verdicts.select(F.col("project"), F.col("article").alias("page"),
                               F.try_to_date(F.col("start_day"), "yyyyMMdd").alias("window_start"))
        warehouse.replace_rows("raw_views", rows, ["project", "page", "window_start"], deleted=gone)
        warehouse.replace_rows("request_verdicts", verdicts, fetches.REQUEST)

    attempts = file_stream(spark, fetch_folder, API_RESPONSES, files_per_batch)
    return run_batches(attempts, write, checkpoint, until_caught_up=until_caught_up)


def current_lake(warehouse: Warehouse) -> DataFrame:
    """Lake rows of the requests whose latest verdict is accepted."""
    accepted = (warehouse.read("request_verdicts").where(F.col("reason").isNull())
                .select("project", F.col("article").alias("page"),
                        F.try_to_date(F.col("start_day"), "yyyyMMdd").alias("window_start")))
    lake = warehouse.read("raw_views")
    return lake.join(accepted, ["project", "page", "window_start"], "left_semi").select(*lake.columns)
