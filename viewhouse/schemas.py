"""Declared schemas of every table the library reads or writes.

Reads always pass an explicit schema, so a page called ``007`` stays text and a
type drift in a file is an error instead of a silent change.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WIKI_PROJECTS = _schema(("project_id", LongType()), ("project_name", StringType()))

WIKI_PAGES = _schema(("page_id", LongType()), ("project_id", LongType()),
                     ("page_name", StringType()))

VIEW_COUNTS = (("desktop_views", IntegerType()), ("mobile_web_views", IntegerType()),
               ("mobile_app_views", IntegerType()), ("all_access_views", IntegerType()))

PAGE_VIEWS = _schema(("view_date", DateType()), ("page_id", LongType()), *VIEW_COUNTS)

RAW_VIEWS = _schema(("project", StringType()), ("page", StringType()),
                    ("window_start", DateType()), ("timestamp", TimestampNTZType()),
                    *VIEW_COUNTS)

API_RESPONSES = _schema(("fetch_id", LongType()), ("project", StringType()),
                        ("article", StringType()), ("access", StringType()),
                        ("agent", StringType()), ("granularity", StringType()),
                        ("start_day", StringType()), ("end_day", StringType()),
                        ("fetched_at", TimestampType()), ("http_status", IntegerType()),
                        ("body", StringType()))

LOAD_LOG = _schema(("run_id", LongType()), ("stage", StringType()),
                   ("project_name", StringType()), ("page_name", StringType()),
                   ("window_start", DateType()), ("window_end", DateType()),
                   ("state", StringType()), ("finished_at", TimestampType()))

WATCHLIST = _schema(("project_name", StringType()), ("page_name", StringType()),
                    ("tracked_from", DateType()), ("requested_at", TimestampType()))

QUAKE_EVENTS = _schema(("event_id", StringType()), ("time", StringType()),
                       ("mag", StringType()), ("mag_type", StringType()),
                       ("place", StringType()), ("latitude", DoubleType()),
                       ("longitude", DoubleType()), ("depth_km", DoubleType()),
                       ("net", StringType()), ("status", StringType()),
                       ("updated", TimestampType()), ("ingested_at", TimestampType()))

CURRENT_EVENTS = _schema(("event_id", StringType()), ("event_time", TimestampType()),
                         ("event_date", DateType()), ("mag", DoubleType()),
                         *[(f.name, f.dataType) for f in QUAKE_EVENTS.fields[3:]],
                         ("versions", LongType()))

REJECTED_EVENTS = _schema(*[(f.name, f.dataType) for f in QUAKE_EVENTS.fields], ("reason", StringType()))

QUAKE_DAY_COUNTS = _schema(("date", DateType()), ("count", LongType()))

QUAKE_DAY_AVGS = _schema(("date", DateType()), ("avg", DoubleType()))

QUARANTINE = _schema(("run_id", LongType()), ("project", StringType()), ("page", StringType()),
                     ("window_start", DateType()), ("reason", StringType()),
                     ("quarantined_at", TimestampType()))

REJECTED_NAMES = _schema(("project_name", StringType()), ("page_name", StringType()),
                         ("tracked_from", DateType()), ("requested_at", TimestampType()),
                         ("reason", StringType()))

FETCHED_DOCUMENTS = _schema(("project", StringType()), ("article", StringType()),
                            ("access", StringType()), ("start_day", StringType()),
                            ("end_day", StringType()), ("url", StringType()),
                            ("http_status", IntegerType()), ("body", StringType()),
                            ("fetched_at", TimestampType()))

LOADED_FACTS = _schema(("project", StringType()), ("page", StringType()),
                       ("window_start", DateType()), ("view_date", DateType()),
                       ("page_id", LongType()), *VIEW_COUNTS)

LATEST_FETCHES = _schema(("project", StringType()), ("article", StringType()),
                         ("start_day", StringType()), ("end_day", StringType()),
                         ("access", StringType()), ("fetched_at", TimestampType()),
                         ("fetch_id", LongType()), ("http_status", IntegerType()),
                         ("body", StringType()))

REQUEST_VERDICTS = _schema(("project", StringType()), ("article", StringType()),
                           ("start_day", StringType()), ("end_day", StringType()),
                           ("reason", StringType()))

DOCUMENT_ROWS = _schema(("project", StringType()), ("article", StringType()),
                        ("start_day", StringType()), ("end_day", StringType()),
                        ("timestamp", TimestampNTZType()), *VIEW_COUNTS)

TABLES: dict[str, StructType] = {
    "wiki_projects": WIKI_PROJECTS,
    "wiki_pages": WIKI_PAGES,
    "page_views": PAGE_VIEWS,
    "raw_views": RAW_VIEWS,
    "api_responses": API_RESPONSES,
    "load_log": LOAD_LOG,
    "watchlist": WATCHLIST,
    "quake_events": QUAKE_EVENTS,
    "quake_day_counts": QUAKE_DAY_COUNTS,
    "quake_day_avgs": QUAKE_DAY_AVGS,
    "ingest_quarantine": QUARANTINE,
    "rejected_names": REJECTED_NAMES,
    "latest_fetches": LATEST_FETCHES,
    "request_verdicts": REQUEST_VERDICTS,
    "document_rows": DOCUMENT_ROWS,
    "current_events": CURRENT_EVENTS,
    "rejected_events": REJECTED_EVENTS,
}

# How each warehouse table is laid out on disk: partition columns and the
# expression (SQL text over the table's own columns) that derives each one.
# Facts, marts and the lake are partitioned by month, so a refresh or a
# monthly load rewrites only the months it touches.  The lake is not
# partitioned by page: one folder per page would mean millions of tiny files
# and folder names longer than file systems allow for long non-Latin titles.
# Instead rows are sorted by project and page inside each month, so a page
# lookup skips row groups by their statistics.
LAYOUTS: dict[str, dict[str, str]] = {
    "page_views": {"view_month": "trunc(view_date, 'MM')"},
    "quake_day_counts": {"mart_month": "trunc(date, 'MM')"},
    "quake_day_avgs": {"mart_month": "trunc(date, 'MM')"},
    "raw_views": {"window_start": "window_start"},
    "latest_fetches": {"start_day": "start_day"},
    "document_rows": {"start_day": "start_day"},
    "current_events": {"event_month": "trunc(event_date, 'MM')"},
}

# Sort order of rows inside each partition of a warehouse table.
SORTS: dict[str, list[str]] = {
    "page_views": ["page_id", "view_date"],
    "raw_views": ["project", "page", "timestamp"],
    "document_rows": ["project", "article", "timestamp"],
    "current_events": ["event_date"],
    "quake_day_counts": ["date"],
    "quake_day_avgs": ["date"],
}

