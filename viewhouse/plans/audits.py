"""Read-only audit jobs: fetches, load intervals, lake state, keys and references."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.operators import fetches, integrity, intervals, lake
from viewhouse.plans.common import prepare, tables_of
from viewhouse.sources.warehouse import Warehouse

# Windows count as finished when they end on or before this day.
BACKFILL_UNTIL = dt.date(2026, 1, 5)
REQUESTS_UNTIL = dt.date(2026, 1, 1)
MART_FIRST = dt.date(2025, 5, 1)
MART_LAST = dt.date(2025, 12, 31)


def latest_fetch_per_request(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The attempt that counts per request and channel, with its retry history."""
    prepare(spark)
    return fetches.latest_fetch_summary(*tables_of(spark, root, warehouse, "api_responses"))


def invalid_api_documents(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every unusable fetch attempt with the first rule it breaks."""
    prepare(spark)
    return fetches.invalid_documents(*tables_of(spark, root, warehouse, "api_responses"))


def parse_api_documents(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per item of every successful, well-formed document."""
    prepare(spark)
    return fetches.document_items(*tables_of(spark, root, warehouse, "api_responses"))


def build_request_keys(spark: SparkSession, root: str, until=REQUESTS_UNTIL,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Request path and lake key per tracked page, channel and finished month."""
    prepare(spark)
    return intervals.request_keys(*tables_of(spark, root, warehouse, "watchlist"), until)


def backfill_pending_ingest(spark: SparkSession, root: str, until=BACKFILL_UNTIL,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Tracked page windows still waiting for a successful ingest."""
    prepare(spark)
    return intervals.pending_ingest(*tables_of(spark, root, warehouse, "watchlist", "load_log"), until)


def load_ready_windows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Page windows ingested but not yet loaded."""
    prepare(spark)
    return intervals.ready_to_load(*tables_of(spark, root, warehouse, "load_log"))


def upstream_ready(spark: SparkSession, root: str, first=MART_FIRST, last=MART_LAST,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Daily runs whose day lies inside a successfully loaded window."""
    prepare(spark)
    return intervals.ready_days(*tables_of(spark, root, warehouse, "load_log"), first, last)


def failed_windows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Page windows whose latest attempt failed."""
    prepare(spark)
    return intervals.failed_windows(*tables_of(spark, root, warehouse, "load_log"))


def quarantine_summary(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rejected requests per reason, project and month over all ingest runs.

    Rows that were written twice count once; a missing reason is a group of its own.
    """
    prepare(spark)
    tries = tables_of(spark, root, warehouse, "ingest_quarantine")[0].distinct()
    month = F.trunc("window_start", "MM").alias("month")
    return tries.groupBy("reason", "project", month).agg(
        F.count_distinct("page", "window_start").alias("requests"), F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("rejections"), F.min("quarantined_at").alias("first_quarantined_at"),
        F.max("quarantined_at").alias("last_quarantined_at"))


def read_lake_window(spark: SparkSession, root: str, project: str | None = None,
                     page: str | None = None, window_start=None,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Rows of one lake page window (default: the smallest key); missing is an error."""
    prepare(spark)
    (raw,) = tables_of(spark, root, warehouse, "raw_views")
    if project is None or page is None or window_start is None:
        first = raw.select("project", "page", "window_start").orderBy(
            "project", "page", "window_start").first()
        if first is None:
            raise LookupError("the lake holds no windows")
        project, page, window_start = first
    rows = lake.window_rows(raw, project, page, window_start)
    if rows.limit(1).count() == 0:
        raise LookupError(f"no lake rows for {project}/{page}/{window_start}")
    return rows


def lake_partition_inventory(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every lake page window with counts, span, gaps and load state."""
    prepare(spark)
    return lake.partition_inventory(*tables_of(spark, root, warehouse, "raw_views", "load_log"))


def lake_fact_reconciliation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lake rows against fact rows per page and day."""
    prepare(spark)
    return lake.reconciliation(*tables_of(spark, root, warehouse, "raw_views", "page_views", "wiki_pages",
                                            "wiki_projects"))


def unresolved_lake_pages(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lake pages the dimensions do not know yet."""
    prepare(spark)
    return lake.unresolved_pages(*tables_of(spark, root, warehouse, "raw_views", "wiki_pages", "wiki_projects"))


def load_completeness(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Loaded windows: expected days against days in the fact table."""
    prepare(spark)
    return lake.load_completeness(*tables_of(spark, root, warehouse, "load_log", "page_views", "wiki_pages",
                                               "wiki_projects"))


def watchlist_name_issues(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Tracking requests whose names are missing or not canonical."""
    prepare(spark)
    return lake.watchlist_name_issues(*tables_of(spark, root, warehouse, "watchlist", "wiki_projects"))


def check_unique_projects(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Key violations in the project dimension."""
    prepare(spark)
    return integrity.project_key_violations(*tables_of(spark, root, warehouse, "wiki_projects"))


def check_unique_pages(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Key violations in the page dimension."""
    prepare(spark)
    return integrity.page_key_violations(*tables_of(spark, root, warehouse, "wiki_pages"))


def check_foreign_key_pages(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Pages pointing at no project."""
    prepare(spark)
    return integrity.pages_without_project(*tables_of(spark, root, warehouse, "wiki_pages", "wiki_projects"))


def check_foreign_key_facts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Fact rows pointing at no page, per missing id."""
    prepare(spark)
    return integrity.missing_page_summary(*tables_of(spark, root, warehouse, "page_views", "wiki_pages"))


def fact_key_conflicts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Page-day keys held by more than one fact row."""
    prepare(spark)
    return integrity.fact_key_conflicts(*tables_of(spark, root, warehouse, "page_views"))


def request_verdicts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per fetched request: accepted, or the first reason it is rejected."""
    prepare(spark)
    return fetches.request_verdicts(*tables_of(spark, root, warehouse, "api_responses"))


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables, used as tests.

LATEST_ATTEMPT_PER_REQUEST_SQL = """
SELECT project, article, access, start_day, end_day,
       arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id,
       arg_max_null(http_status, (fetched_at, fetch_id)) AS http_status,
       count(*) AS attempts,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_attempts,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM api_responses GROUP BY 1, 2, 3, 4, 5
"""

DOCUMENT_CHECKS_SQL = """
WITH parsed AS (
    SELECT *, try(json(body)) AS doc FROM api_responses
),
shaped AS (
    SELECT *, CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT'
                        AND json_type(doc, '$.items') = 'ARRAY'
                   THEN CAST(json_extract(doc, '$.items') AS JSON[]) END AS items
    FROM parsed
),
judged AS (
    SELECT *,
        list_bool_or(list_transform(items, lambda x: NOT coalesce(regexp_matches(x ->> 'timestamp', '^[0-9]{10}$')
              AND try_strptime(x ->> 'timestamp', '%Y%m%d%H') IS NOT NULL, false))) AS bad_ts,
        list_bool_or(list_transform(items, lambda x: NOT coalesce(regexp_matches(x ->> 'views', '^-?[0-9]+$')
              AND TRY_CAST(x ->> 'views' AS INTEGER) IS NOT NULL, false))) AS bad_views
    FROM shaped
)"""

UNUSABLE_ATTEMPTS_SQL = f"""
WITH {DOCUMENT_CHECKS_SQL.strip()[5:]}
SELECT fetch_id, project, article, access, start_day, fetched_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN items IS NULL THEN 'no_items'
            WHEN coalesce(bad_ts, false) THEN 'bad_timestamp'
            WHEN coalesce(bad_views, false) THEN 'bad_views' END AS reason
FROM judged
WHERE http_status IS NULL OR http_status <> 200 OR doc IS NULL OR items IS NULL
   OR coalesce(bad_ts, false) OR coalesce(bad_views, false)
"""

DOCUMENT_ITEMS_SQL = f"""
WITH {DOCUMENT_CHECKS_SQL.strip()[5:]},
exploded AS (
    SELECT fetch_id, project, article, access, unnest(items) AS item,
           unnest(generate_series(0, len(items) - 1)) AS position
    FROM judged WHERE http_status = 200 AND items IS NOT NULL
)
SELECT fetch_id, CAST(position AS INTEGER) AS position, project, article, access,
       item ->> 'timestamp' AS timestamp_text, item ->> 'views' AS views_text,
       CASE WHEN regexp_matches(item ->> 'timestamp', '^[0-9]{{10}}$')
            THEN CAST(try_strptime(item ->> 'timestamp', '%Y%m%d%H') AS DATE) END AS day,
       CASE WHEN regexp_matches(item ->> 'views', '^-?[0-9]+$')
            THEN TRY_CAST(item ->> 'views' AS INTEGER) END AS views
FROM exploded
"""

TRACKED_PAGES_CTE = """
tracked AS (
    SELECT project_name,
           replace(regexp_replace(page_name, '^\\s+|\\s+$', '', 'g'), ' ', '_') AS page_name,
           min(tracked_from) AS tracked_from
    FROM watchlist WHERE page_name IS NOT NULL GROUP BY 1, 2
)"""

REQUEST_KEYS_SQL = f"""
WITH {TRACKED_PAGES_CTE.strip()},
windows AS (
    SELECT project_name, page_name,
           CAST(unnest(generate_series(date_trunc('month', tracked_from), DATE '2025-12-01',
                                       INTERVAL 1 MONTH)) AS DATE) AS window_start
    FROM tracked
),
keyed AS (
    SELECT w.*, a.access, strftime(window_start, '%Y%m%d') AS start_day,
           strftime(CAST(window_start + INTERVAL 1 MONTH AS DATE), '%Y%m%d') AS end_day
    FROM windows w CROSS JOIN (VALUES ('desktop'), ('mobile-web'), ('mobile-app')) a(access)
)
SELECT project_name, page_name, access, window_start, start_day, end_day,
       '/metrics/pageviews/per-article/' || project_name || '/' || access || '/all-agents/'
       || url_encode(page_name) || '/daily/' || start_day || '/' || end_day AS url,
       'raw/' || project_name || '/' || page_name || '/' || start_day || '/' || start_day
       || '_00-00-00.gz.parquet' AS lake_key
FROM keyed
"""

PENDING_INGEST_WINDOWS_SQL = f"""
WITH {TRACKED_PAGES_CTE.strip()},
windows AS (
    SELECT project_name, page_name,
           CAST(unnest(generate_series(date_trunc('month', tracked_from), DATE '2025-12-01',
                                       INTERVAL 1 MONTH)) AS DATE) AS window_start
    FROM tracked
)
SELECT w.project_name, w.page_name, w.window_start,
       CAST(w.window_start + INTERVAL 1 MONTH AS DATE) AS window_end
FROM windows w
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.stage = 'ingest' AND l.state = 'success'
                  AND l.project_name = w.project_name AND l.page_name = w.page_name
                  AND l.window_start = w.window_start)
"""

LOADABLE_WINDOWS_SQL = """
SELECT project_name, page_name, window_start, window_end, max(finished_at) AS ingested_at
FROM load_log i WHERE stage = 'ingest' AND state = 'success'
  AND NOT EXISTS (SELECT 1 FROM load_log l WHERE l.stage = 'load' AND l.state = 'success'
                  AND l.project_name = i.project_name AND l.page_name = i.page_name
                  AND l.window_start = i.window_start AND l.window_end = i.window_end)
GROUP BY 1, 2, 3, 4
"""

READY_MART_DAYS_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2025-05-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT d.day, min(l.finished_at) AS ready_at
FROM days d JOIN load_log l ON l.stage = 'load' AND l.state = 'success'
     AND l.window_start <= d.day AND d.day < l.window_end
GROUP BY d.day
"""

FAILED_WINDOWS_SQL = """
SELECT stage, project_name, page_name, window_start,
       arg_max_null(window_end, (finished_at, run_id)) AS window_end,
       count(*) AS attempts, count(*) FILTER (WHERE state = 'failed') AS failures,
       arg_max(finished_at, (finished_at, run_id)) AS last_failed_at
FROM load_log GROUP BY 1, 2, 3, 4
HAVING arg_max(state, (finished_at, run_id)) = 'failed'
"""

QUARANTINE_SUMMARY_SQL = """
SELECT reason, project, date_trunc('month', window_start)::DATE AS month,
       count(DISTINCT (page, window_start)) AS requests, count(DISTINCT run_id) AS runs, count(*) AS rejections,
       min(quarantined_at) AS first_quarantined_at, max(quarantined_at) AS last_quarantined_at
FROM (SELECT DISTINCT * FROM ingest_quarantine) GROUP BY ALL
"""

SMALLEST_LAKE_WINDOW_SQL = """
SELECT * FROM raw_views WHERE (project, page, window_start) = (
    SELECT (project, page, window_start) FROM raw_views
    ORDER BY project COLLATE "C", page COLLATE "C", window_start LIMIT 1)
"""

LAKE_INVENTORY_SQL = """
SELECT r.project, r.page, r.window_start, count(*) AS rows,
       CAST(min(r.timestamp) AS DATE) AS first_day, CAST(max(r.timestamp) AS DATE) AS last_day,
       count(*) FILTER (WHERE all_access_views IS NULL) AS null_total_rows,
       count(*) FILTER (WHERE mobile_web_views IS NULL) AS mobile_web_missing,
       count(*) FILTER (WHERE mobile_app_views IS NULL) AS mobile_app_missing,
       EXISTS (SELECT 1 FROM load_log l WHERE l.stage = 'load' AND l.state = 'success'
               AND l.project_name = r.project AND l.page_name = r.page
               AND l.window_start = r.window_start) AS loaded
FROM raw_views r GROUP BY 1, 2, 3
"""

NAMED_PAGES_CTE = """
named AS (
    SELECT j.project_name, p.page_name, p.page_id
    FROM wiki_pages p JOIN wiki_projects j ON p.project_id = j.project_id
)"""

LAKE_FACT_RECONCILIATION_SQL = f"""
WITH {NAMED_PAGES_CTE.strip()},
lake AS (
    SELECT n.page_id, CAST(r.timestamp AS DATE) AS day, count(*) AS lake_rows,
           arg_max_null(r.all_access_views, r.window_start) AS lake_total
    FROM raw_views r JOIN named n ON n.project_name = r.project AND n.page_name = r.page
    GROUP BY 1, 2
),
facts AS (
    SELECT page_id, view_date AS day, count(*) AS fact_rows,
           min(all_access_views) AS fact_min_total, max(all_access_views) AS fact_max_total
    FROM page_views GROUP BY 1, 2
)
SELECT l.page_id, l.day, l.lake_rows, l.lake_total, coalesce(f.fact_rows, 0) AS fact_rows,
       f.fact_min_total, f.fact_max_total
FROM lake l LEFT JOIN facts f ON f.page_id = l.page_id AND f.day = l.day
"""

UNRESOLVED_LAKE_PAGES_SQL = f"""
WITH {NAMED_PAGES_CTE.strip()}
SELECT r.project, r.page,
       EXISTS (SELECT 1 FROM wiki_projects j WHERE j.project_name = r.project) AS project_known,
       count(DISTINCT r.window_start) AS windows, count(*) AS rows
FROM raw_views r
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.project_name = r.project AND n.page_name = r.page)
GROUP BY 1, 2
"""

LOAD_COMPLETENESS_SQL = f"""
WITH {NAMED_PAGES_CTE.strip()},
windows AS (
    SELECT DISTINCT n.page_id, l.window_start, l.window_end
    FROM load_log l JOIN named n ON n.project_name = l.project_name AND n.page_name = l.page_name
    WHERE l.stage = 'load' AND l.state = 'success'
)
SELECT w.page_id, w.window_start, w.window_end,
       CAST(w.window_end - w.window_start + 1 AS INTEGER) AS expected_days,
       count(DISTINCT f.view_date) AS fact_days, count(f.view_date) AS fact_rows,
       count(f.view_date) FILTER (WHERE f.all_access_views IS NULL) AS null_total_rows
FROM windows w LEFT JOIN page_views f
     ON f.page_id = w.page_id AND f.view_date BETWEEN w.window_start AND w.window_end
GROUP BY 1, 2, 3
"""

WATCHLIST_NAME_ISSUES_SQL = """
SELECT issue, project_name, count(*) AS rows FROM (
    SELECT project_name,
           CASE WHEN page_name IS NULL THEN 'null_name'
                WHEN regexp_matches(page_name, '^\\s|\\s$') THEN 'blank_edges'
                WHEN contains(page_name, ' ') THEN 'spaces'
                WHEN project_name NOT IN (SELECT project_name FROM wiki_projects) THEN 'unknown_project'
           END AS issue
    FROM watchlist)
WHERE issue IS NOT NULL GROUP BY 1, 2
"""

PROJECT_KEY_VIOLATIONS_SQL = """
SELECT 'null_id' AS rule, CAST(NULL AS VARCHAR) AS value, count(*) AS rows
FROM wiki_projects WHERE project_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_id', CAST(project_id AS VARCHAR), count(*) FROM wiki_projects
WHERE project_id IS NOT NULL GROUP BY project_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_name', project_name, count(*) FROM wiki_projects
WHERE project_name IS NOT NULL GROUP BY project_name HAVING count(*) > 1
"""

PAGE_KEY_VIOLATIONS_SQL = """
SELECT 'null_id' AS rule, CAST(NULL AS VARCHAR) AS value, count(*) AS rows
FROM wiki_pages WHERE page_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_id', CAST(page_id AS VARCHAR), count(*) FROM wiki_pages
WHERE page_id IS NOT NULL GROUP BY page_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_name', CAST(project_id AS VARCHAR) || '/' || page_name, count(*) FROM wiki_pages
WHERE project_id IS NOT NULL AND page_name IS NOT NULL GROUP BY project_id, page_name
HAVING count(*) > 1
"""

PAGES_WITHOUT_PROJECT_SQL = """
SELECT * FROM wiki_pages p WHERE project_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wiki_projects j WHERE j.project_id = p.project_id)
"""

FACTS_WITHOUT_PAGE_SQL = """
SELECT page_id, count(*) AS rows, min(view_date) AS first_date, max(view_date) AS last_date
FROM page_views f WHERE page_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wiki_pages p WHERE p.page_id = f.page_id)
GROUP BY page_id
"""

FACT_KEY_CONFLICTS_SQL = """
WITH copies AS (SELECT *, count(*) AS c FROM page_views GROUP BY ALL)
SELECT page_id, view_date, sum(c)::BIGINT AS rows, count(*) AS distinct_rows,
       min(all_access_views) AS min_total, max(all_access_views) AS max_total
FROM copies GROUP BY page_id, view_date HAVING sum(c) > 1
"""

REQUEST_VERDICTS_SQL = """
WITH latest AS (
    SELECT project, article, start_day, end_day, access,
           arg_max_null(http_status, (fetched_at, fetch_id)) AS http_status,
           arg_max_null(body, (fetched_at, fetch_id)) AS body, max(fetched_at) AS last_at
    FROM api_responses WHERE access IN ('desktop', 'mobile-web', 'mobile-app') GROUP BY ALL
),
parsed AS (SELECT *, try(json(body)) AS doc FROM latest),
shaped AS (
    SELECT *, CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT'
                        AND json_type(doc, '$.items') = 'ARRAY'
                   THEN CAST(json_extract(doc, '$.items') AS JSON[]) END AS items
    FROM parsed
),
judged AS (
    SELECT *,
        list_bool_or(list_transform(items, lambda x: NOT coalesce(regexp_matches(x ->> 'timestamp', '^[0-9]{10}$')
              AND try_strptime(x ->> 'timestamp', '%Y%m%d%H') IS NOT NULL, false))) AS bad_ts,
        list_bool_or(list_transform(items, lambda x: NOT coalesce(regexp_matches(x ->> 'views', '^-?[0-9]+$')
              AND TRY_CAST(x ->> 'views' AS INTEGER) IS NOT NULL, false))) AS bad_views
    FROM shaped
),
channel AS (
    SELECT *, CASE WHEN http_status IS NULL THEN 'no_response'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN doc IS NULL THEN 'bad_json'
                   WHEN items IS NULL THEN 'no_items'
                   WHEN coalesce(bad_ts, false) THEN 'bad_timestamp'
                   WHEN coalesce(bad_views, false) THEN 'bad_views' END AS problem,
              CASE access WHEN 'desktop' THEN 0 WHEN 'mobile-web' THEN 1 ELSE 2 END AS o
    FROM judged
),
per_request AS (
    SELECT project, article, start_day, end_day, count(*) AS channels,
           max(last_at) AS last_fetched_at,
           arg_min(problem, o) FILTER (WHERE problem IS NOT NULL) AS first_problem
    FROM channel GROUP BY ALL
),
flat AS (
    SELECT project, article, start_day, end_day, access, item ->> 'timestamp' AS ts,
           CAST(item ->> 'views' AS INTEGER) AS views
    FROM (SELECT c.*, unnest(c.items) AS item FROM channel c WHERE c.problem IS NULL)
),
hours AS (
    SELECT project, article, start_day, end_day, ts,
           max(views) FILTER (WHERE access = 'desktop') AS dv,
           max(views) FILTER (WHERE access = 'mobile-web') AS wv,
           max(views) FILTER (WHERE access = 'mobile-app') AS av
    FROM flat GROUP BY ALL
),
overflowing AS (
    SELECT project, article, start_day, end_day FROM hours GROUP BY ALL
    HAVING max(CAST(dv AS BIGINT) + wv + av) > 2147483647
)
SELECT p.project, p.article, p.start_day, p.end_day, p.channels, p.last_fetched_at,
       CASE WHEN p.channels < 3 THEN 'missing_channel'
            WHEN p.first_problem IS NOT NULL THEN p.first_problem
            WHEN (p.project, p.article, p.start_day, p.end_day) IN (SELECT * FROM overflowing)
                 THEN 'sum_overflow' END AS reason
FROM per_request p
"""
