"""Report and traffic jobs over the fact table.

The correlation reports compare the two busiest pages of the page dimension
(most fact rows, ties to the smaller id) unless pages are named explicitly;
the default range and units are weeks within quarters from 2020-01-01 to
2026-01-01, both ends included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewhouse.operators import correlation, neighbours, traffic
from viewhouse.plans.common import prepare, tables_of
from viewhouse.sources.warehouse import Warehouse

REPORT_START = dt.date(2020, 1, 1)
REPORT_END = dt.date(2026, 1, 1)
SERIES_START = dt.date(2024, 1, 1)
SERIES_END = dt.date(2024, 12, 31)
SIMILAR_FIRST = dt.date(2024, 1, 1)


def _busiest_pair(views: DataFrame, pages: DataFrame, projects: DataFrame) -> tuple[str, str, str, str] | None:
    """Project and page names of the two busiest pages; None if there are no two, or one has no name."""
    top = correlation.busiest_pages(views, pages, projects, 2).collect()
    names = tuple(name for row in top for name in (row["project_name"], row["page_name"]))
    return names if len(names) == 4 and None not in names else None


def rank_correlation_report(spark: SparkSession, root: str, subperiod: str = "week",
                            period: str = "quarter", start=REPORT_START,
                            end=REPORT_END, pages: tuple[str, str, str, str] | None = None,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Rank correlation of two pages per period (the flagship report)."""
    prepare(spark)
    tables = tables_of(spark, root, warehouse, "page_views", "wiki_pages", "wiki_projects")
    pair = pages or _busiest_pair(*tables)
    report = correlation.rank_correlation_report(*tables, *(pair or ("", "", "", "")), start, end, subperiod, period)
    return report if pair else report.limit(0)


def pearson_correlation_by_period(spark: SparkSession, root: str, subperiod: str = "week",
                                  period: str = "quarter", start=REPORT_START,
                                  end=REPORT_END, warehouse: Warehouse | None = None) -> DataFrame:
    """Value (not rank) correlation of the two busiest pages per period."""
    prepare(spark)
    tables = tables_of(spark, root, warehouse, "page_views", "wiki_pages", "wiki_projects")
    pair = _busiest_pair(*tables)
    report = correlation.pearson_by_period(*tables, *(pair or ("", "", "", "")), start, end, subperiod, period)
    return report if pair else report.limit(0)


def rank_correlation_many_pairs(spark: SparkSession, root: str, subperiod: str = "week",
                                period: str = "quarter", warehouse: Warehouse | None = None) -> DataFrame:
    """The rank report of the busiest page against every other page."""
    prepare(spark)
    views, wiki_pages, projects = tables_of(spark, root, warehouse, "page_views", "wiki_pages", "wiki_projects")
    top = correlation.busiest_pages(views, wiki_pages, projects, 1).collect()
    if not top:
        return correlation.rank_correlation_against(views, wiki_pages, -1, None, None,
                                                    subperiod, period).limit(0)
    anchor = top[0]
    return correlation.rank_correlation_against(views, wiki_pages, anchor["page_id"],
                                                anchor["first_day"], anchor["last_day"],
                                                subperiod, period)


def most_similar_pages(spark: SparkSession, root: str, first=SIMILAR_FIRST, weeks: int = 52, count: int = 5,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """For every page, the pages of its project whose weekly traffic moves most like its own."""
    prepare(spark)
    views, pages = tables_of(spark, root, warehouse, "page_views", "wiki_pages")
    return neighbours.most_similar_pages(neighbours.weekly_totals(views, first, weeks), pages, count)


def view_spikes(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Days on which a page drew at least five times its usual views."""
    prepare(spark)
    return traffic.view_spikes(*tables_of(spark, root, warehouse, "page_views", "wiki_pages", "wiki_projects"))


def complete_page_series(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every page's daily views without gaps: zeros on loaded days, no rows for days never loaded."""
    prepare(spark)
    return traffic.complete_series(*tables_of(spark, root, warehouse, "page_views", "load_log", "wiki_pages", "wiki_projects"))


def subperiod_totals(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every page's weekly totals within quarters."""
    prepare(spark)
    (views,) = tables_of(spark, root, warehouse, "page_views")
    return correlation.subperiod_totals(views)


def subperiod_ranks(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every page's weekly totals ranked within their quarter."""
    prepare(spark)
    (views,) = tables_of(spark, root, warehouse, "page_views")
    return correlation.subperiod_ranks(views)


def period_starts(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Each fact date truncated to every calendar unit the report accepts."""
    prepare(spark)
    (views,) = tables_of(spark, root, warehouse, "page_views")
    return traffic.period_starts(views)


def rank_pages_by_month(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Pages of each project ranked by monthly views."""
    prepare(spark)
    return traffic.rank_pages_by_month(*tables_of(spark, root, warehouse, "page_views", "wiki_pages",
                                                    "wiki_projects"))


def monthly_channel_totals(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Views per project, month and channel."""
    prepare(spark)
    return traffic.monthly_channel_totals(*tables_of(spark, root, warehouse, "page_views", "wiki_pages",
                                                       "wiki_projects"))


def project_daily_views(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Views per project and day."""
    prepare(spark)
    return traffic.project_daily_views(*tables_of(spark, root, warehouse, "page_views", "wiki_pages",
                                                    "wiki_projects"))


def channel_gaps(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per page and month, rows whose total is missing."""
    prepare(spark)
    (views,) = tables_of(spark, root, warehouse, "page_views")
    return traffic.channel_gaps(views)


def missing_fact_days(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Days without a fact row inside each page's loaded history."""
    prepare(spark)
    return traffic.missing_fact_days(*tables_of(spark, root, warehouse, "page_views", "wiki_pages"))


def page_series(spark: SparkSession, root: str, project_name: str | None = None,
                page_name: str | None = None, start=SERIES_START, end=SERIES_END,
                warehouse: Warehouse | None = None) -> DataFrame:
    """One page's daily facts in a range (default: the busiest page, 2024)."""
    prepare(spark)
    tables = tables_of(spark, root, warehouse, "page_views", "wiki_pages", "wiki_projects")
    if project_name is None or page_name is None:
        top = correlation.busiest_pages(*tables, 1).collect()
        if not top or None in (top[0]["project_name"], top[0]["page_name"]):
            return traffic.page_series(*tables, "", "", start, end).limit(0)
        project_name, page_name = top[0]["project_name"], top[0]["page_name"]
    return traffic.page_series(*tables, project_name, page_name, start, end)


def mobile_share_by_month(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Share of views from mobile channels per project and month."""
    prepare(spark)
    return traffic.mobile_share_by_month(*tables_of(spark, root, warehouse, "page_views", "wiki_pages",
                                                      "wiki_projects"))


def weekly_view_changes(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Week-over-week change of every page's views."""
    prepare(spark)
    (views,) = tables_of(spark, root, warehouse, "page_views")
    return traffic.weekly_view_changes(views)


# ---------------------------------------------------------------------------
# The same results stated in SQL over the source tables, used as tests.

BUSIEST_PAGES_CTE = """
busiest AS (
    SELECT p.page_id, j.project_name, p.page_name,
           row_number() OVER (ORDER BY c.n DESC, p.page_id) AS pos
    FROM (SELECT page_id, count(*) AS n FROM page_views
          WHERE page_id IS NOT NULL GROUP BY page_id) c
    JOIN wiki_pages p ON p.page_id = c.page_id
    LEFT JOIN wiki_projects j ON j.project_id = p.project_id
),
named AS (
    SELECT f.*, j.project_name, p.page_name
    FROM page_views f
    JOIN wiki_pages p ON f.page_id = p.page_id
    JOIN wiki_projects j ON p.project_id = j.project_id
),
side_a AS (SELECT n.* FROM named n JOIN busiest b
           ON b.pos = 1 AND n.project_name = b.project_name AND n.page_name = b.page_name),
side_b AS (SELECT n.* FROM named n JOIN busiest b
           ON b.pos = 2 AND n.project_name = b.project_name AND n.page_name = b.page_name),
weekly AS (
    SELECT date_trunc('quarter', a.view_date) AS period,
           date_trunc('week', a.view_date) AS subperiod,
           sum(a.all_access_views) AS a, sum(b.all_access_views) AS b
    FROM side_a a JOIN side_b b ON a.view_date = b.view_date
    WHERE a.view_date BETWEEN DATE '2020-01-01' AND DATE '2026-01-01'
    GROUP BY 1, 2
)"""

RANK_CORRELATION_OF_BUSIEST_PAIR_SQL = f"""
WITH {BUSIEST_PAGES_CTE.strip()},
ranked AS (
    SELECT period,
           rank() OVER (PARTITION BY period ORDER BY a ASC NULLS LAST) AS ra,
           rank() OVER (PARTITION BY period ORDER BY b ASC NULLS LAST) AS rb
    FROM weekly
)
SELECT timezone('UTC', CAST(period AS TIMESTAMP)) AS period,
       covar_pop(ra, rb) / nullif(sqrt(var_pop(ra) * var_pop(rb)), 0) AS spearman_correlation
FROM ranked GROUP BY period ORDER BY period
"""

PEARSON_CORRELATION_OF_BUSIEST_PAIR_SQL = f"""
WITH {BUSIEST_PAGES_CTE.strip()},
both_known AS (
    SELECT period,
           CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN a END AS x,
           CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN b END AS y
    FROM weekly
)
SELECT timezone('UTC', CAST(period AS TIMESTAMP)) AS period,
       covar_pop(x, y) / nullif(sqrt(var_pop(x) * var_pop(y)), 0) AS pearson_correlation
FROM both_known GROUP BY period ORDER BY period
"""

RANK_CORRELATION_AGAINST_BUSIEST_PAGE_SQL = """
WITH anchor AS (
    SELECT c.page_id FROM (SELECT page_id, count(*) AS n FROM page_views
                           WHERE page_id IS NOT NULL GROUP BY page_id) c
    JOIN wiki_pages p ON p.page_id = c.page_id
    ORDER BY c.n DESC, c.page_id LIMIT 1
),
a AS (SELECT f.* FROM page_views f JOIN anchor USING (page_id)),
b AS (SELECT f.* FROM page_views f JOIN wiki_pages p ON p.page_id = f.page_id
      WHERE f.page_id NOT IN (SELECT page_id FROM anchor)),
weekly AS (
    SELECT b.page_id, date_trunc('quarter', a.view_date) AS period,
           date_trunc('week', a.view_date) AS subperiod,
           sum(a.all_access_views) AS a, sum(b.all_access_views) AS b
    FROM a JOIN b ON a.view_date = b.view_date
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT page_id, period,
           rank() OVER (PARTITION BY page_id, period ORDER BY a ASC NULLS LAST) AS ra,
           rank() OVER (PARTITION BY page_id, period ORDER BY b ASC NULLS LAST) AS rb
    FROM weekly
)
SELECT page_id, timezone('UTC', CAST(period AS TIMESTAMP)) AS period,
       covar_pop(ra, rb) / nullif(sqrt(var_pop(ra) * var_pop(rb)), 0) AS spearman_correlation
FROM ranked GROUP BY page_id, period
"""

WEEKLY_TOTALS_WITHIN_QUARTERS_SQL = """
SELECT page_id, CAST(date_trunc('quarter', view_date) AS DATE) AS period,
       CAST(date_trunc('week', view_date) AS DATE) AS subperiod,
       CAST(sum(all_access_views) AS BIGINT) AS total, count(*) AS rows,
       count(*) FILTER (WHERE all_access_views IS NULL) AS null_rows
FROM page_views
WHERE page_id IS NOT NULL AND view_date IS NOT NULL
GROUP BY 1, 2, 3
"""

WEEKLY_TOTAL_RANKS_WITHIN_QUARTERS_SQL = """
WITH totals AS (
    SELECT page_id, CAST(date_trunc('quarter', view_date) AS DATE) AS period,
           CAST(date_trunc('week', view_date) AS DATE) AS subperiod,
           CAST(sum(all_access_views) AS BIGINT) AS total
    FROM page_views WHERE page_id IS NOT NULL AND view_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT page_id, period, subperiod, total,
       rank() OVER (PARTITION BY page_id, period ORDER BY total ASC NULLS LAST) AS rank
FROM totals
"""

CALENDAR_UNIT_STARTS_SQL = """
SELECT day,
       CAST(date_trunc('week', day) AS DATE) AS week,
       CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(date_trunc('quarter', day) AS DATE) AS quarter,
       CAST(date_trunc('year', day) AS DATE) AS year,
       make_date(CAST(year(day) - year(day) % 10 AS BIGINT), 1, 1) AS decade,
       make_date(CAST((year(day) - 1) // 100 * 100 + 1 AS BIGINT), 1, 1) AS century,
       make_date(CAST((year(day) - 1) // 1000 * 1000 + 1 AS BIGINT), 1, 1) AS millennium
FROM (SELECT DISTINCT view_date AS day FROM page_views WHERE view_date IS NOT NULL)
"""

NAMED_FACTS_CTE = """
named AS (
    SELECT f.*, j.project_name, p.page_name
    FROM page_views f
    JOIN wiki_pages p ON f.page_id = p.page_id
    JOIN wiki_projects j ON p.project_id = j.project_id
)"""

MONTHLY_PAGE_RANKS_SQL = f"""
WITH {NAMED_FACTS_CTE.strip()},
totals AS (
    SELECT project_name, CAST(date_trunc('month', view_date) AS DATE) AS month, page_id,
           CAST(sum(all_access_views) AS BIGINT) AS total
    FROM named GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (PARTITION BY project_name, month ORDER BY total DESC NULLS LAST) AS rank
FROM totals
"""

MONTHLY_CHANNEL_TOTALS_SQL = f"""
WITH {NAMED_FACTS_CTE.strip()}
SELECT project_name, CAST(date_trunc('month', view_date) AS DATE) AS month,
       CAST(sum(desktop_views) AS BIGINT) AS desktop,
       CAST(sum(mobile_web_views) AS BIGINT) AS mobile_web,
       CAST(sum(mobile_app_views) AS BIGINT) AS mobile_app,
       CAST(sum(all_access_views) AS BIGINT) AS all_access,
       count(*) AS rows, count(DISTINCT page_id) AS pages
FROM named GROUP BY 1, 2
"""

PROJECT_DAILY_VIEWS_SQL = f"""
WITH {NAMED_FACTS_CTE.strip()}
SELECT project_name, view_date, CAST(sum(all_access_views) AS BIGINT) AS all_access,
       count(DISTINCT page_id) AS pages,
       count(*) FILTER (WHERE all_access_views IS NULL) AS null_total_rows
FROM named GROUP BY 1, 2
"""

CHANNEL_GAPS_SQL = """
SELECT page_id, CAST(date_trunc('month', view_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE mobile_web_views IS NULL) AS web_missing,
       count(*) FILTER (WHERE mobile_app_views IS NULL) AS app_missing,
       count(*) FILTER (WHERE all_access_views IS NULL) AS total_missing
FROM page_views WHERE page_id IS NOT NULL AND view_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE all_access_views IS NULL) > 0
"""

MISSING_FACT_DAYS_SQL = """
WITH days AS (
    SELECT DISTINCT f.page_id, f.view_date FROM page_views f
    WHERE f.view_date IS NOT NULL AND f.page_id IN (SELECT page_id FROM wiki_pages)
),
spans AS (SELECT page_id, min(view_date) AS lo, max(view_date) AS hi FROM days GROUP BY page_id),
every_day AS (
    SELECT page_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT e.page_id, e.day FROM every_day e
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.page_id = e.page_id AND d.view_date = e.day)
"""

BUSIEST_PAGE_SERIES_2024_SQL = f"""
WITH {NAMED_FACTS_CTE.strip()},
busiest AS (
    SELECT j.project_name, p.page_name
    FROM (SELECT page_id, count(*) AS n FROM page_views
          WHERE page_id IS NOT NULL GROUP BY page_id) c
    JOIN wiki_pages p ON p.page_id = c.page_id
    LEFT JOIN wiki_projects j ON j.project_id = p.project_id
    ORDER BY c.n DESC, p.page_id LIMIT 1
)
SELECT n.project_name, n.page_name, n.view_date, n.desktop_views, n.mobile_web_views,
       n.mobile_app_views, n.all_access_views
FROM named n JOIN busiest b ON n.project_name = b.project_name AND n.page_name = b.page_name
WHERE n.view_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

WEEK_OVER_WEEK_CHANGES_SQL = """
WITH weekly AS (
    SELECT page_id, CAST(date_trunc('week', view_date) AS DATE) AS week,
           CAST(sum(all_access_views) AS BIGINT) AS total
    FROM page_views WHERE page_id IS NOT NULL AND view_date IS NOT NULL GROUP BY 1, 2
)
SELECT w.page_id, w.week, w.total, p.total AS previous_total, w.total - p.total AS change
FROM weekly w LEFT JOIN weekly p
  ON p.page_id = w.page_id AND p.week = CAST(w.week - INTERVAL 7 DAY AS DATE)
"""

MOBILE_SHARE_BY_MONTH_SQL = f"""
WITH {NAMED_FACTS_CTE.strip()}
SELECT project_name, CAST(date_trunc('month', view_date) AS DATE) AS month,
       count(*) AS complete_rows,
       CAST(sum(CAST(mobile_web_views AS BIGINT) + mobile_app_views) AS BIGINT) AS mobile_views,
       CAST(sum(CAST(desktop_views AS BIGINT) + mobile_web_views + mobile_app_views) AS BIGINT) AS all_views,
       CAST(sum(CAST(mobile_web_views AS BIGINT) + mobile_app_views) AS DOUBLE)
         / nullif(CAST(sum(CAST(desktop_views AS BIGINT) + mobile_web_views + mobile_app_views) AS DOUBLE), 0)
         AS mobile_share
FROM named
WHERE desktop_views IS NOT NULL AND mobile_web_views IS NOT NULL AND mobile_app_views IS NOT NULL
GROUP BY 1, 2
"""

MOST_SIMILAR_PAGES_SQL = """
WITH daily AS (
    SELECT page_id, view_date, max(all_access_views) AS views FROM page_views
    WHERE view_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-29' GROUP BY ALL HAVING views IS NOT NULL
),
weekly AS (SELECT page_id, date_trunc('week', view_date) AS week, sum(views) AS total FROM daily GROUP BY ALL),
whole AS (SELECT page_id FROM weekly GROUP BY ALL HAVING count(*) = 52 AND min(total) < max(total)),
ranked AS (
    SELECT w.page_id, p.project_id, week, rank() OVER (PARTITION BY w.page_id ORDER BY total) AS r
    FROM weekly w JOIN whole USING (page_id) JOIN (SELECT DISTINCT page_id, project_id FROM wiki_pages) p USING (page_id)
    WHERE p.project_id IS NOT NULL
),
pairs AS (
    SELECT a.page_id, b.page_id AS neighbour_id, corr(a.r, b.r) AS similarity
    FROM ranked a JOIN ranked b ON a.project_id = b.project_id AND a.week = b.week AND a.page_id <> b.page_id GROUP BY 1, 2
)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY round(similarity, 6) DESC, neighbour_id) AS INTEGER) AS place,
       neighbour_id, similarity
FROM pairs QUALIFY place <= 5
"""

VIEW_SPIKES_SQL = """
WITH daily AS (
    SELECT page_id, view_date, max(all_access_views) AS views FROM page_views
    WHERE page_id IS NOT NULL AND view_date IS NOT NULL GROUP BY ALL HAVING views IS NOT NULL
),
usual AS (
    SELECT a.page_id, a.view_date, a.views, median(b.views) AS baseline
    FROM daily a JOIN daily b ON a.page_id = b.page_id AND b.view_date BETWEEN a.view_date - 28 AND a.view_date - 1
    GROUP BY 1, 2, 3 HAVING count(*) >= 14
)
SELECT u.page_id, view_date, project_name, page_name, views, baseline, views / baseline AS ratio
FROM usual u LEFT JOIN wiki_pages p ON u.page_id = p.page_id LEFT JOIN wiki_projects j ON p.project_id = j.project_id
WHERE baseline > 0 AND views >= 5 * baseline
"""

# Daily series without gaps: days of successful loads or with facts, missing counts as 0.
COMPLETE_PAGE_SERIES_SQL = """
WITH days AS (
    SELECT page_id, unnest(range(window_start::TIMESTAMP, window_end::TIMESTAMP, INTERVAL 1 DAY))::DATE AS view_date,
           NULL::INT AS d, NULL::INT AS w, NULL::INT AS a
    FROM load_log JOIN wiki_projects USING (project_name) JOIN wiki_pages USING (project_id, page_name)
    WHERE stage = 'load' AND state = 'success'
    UNION ALL
    SELECT page_id, view_date, desktop_views, mobile_web_views, mobile_app_views FROM page_views
    WHERE view_date IS NOT NULL AND page_id IN (SELECT page_id FROM wiki_pages)
), best AS (SELECT page_id, view_date, max(d) AS d, max(w) AS w, max(a) AS a FROM days GROUP BY ALL)
SELECT page_id, view_date, coalesce(d, 0) AS desktop_views, coalesce(w, 0) AS mobile_web_views,
       coalesce(a, 0) AS mobile_app_views,
       coalesce(d, 0)::BIGINT + coalesce(w, 0) + coalesce(a, 0) AS all_access_views,
       (d IS NULL)::INT + (w IS NULL)::INT + (a IS NULL)::INT AS filled_channels
FROM best
"""
