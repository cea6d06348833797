"""Jobs that give SQL users the warehouse: layers of named tables, and the report as a function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewhouse.plans.common import prepare, warehouse_for
from viewhouse.plans.loads import replace_facts_from_lake
from viewhouse.sources import catalogue
from viewhouse.sources.warehouse import Warehouse

REPORT_DAYS = ("01.01.2020", "01.01.2026")

BUSIEST_NAMED_PAGES_SQL = """
SELECT j.project_name, p.page_name
FROM page_views f JOIN wiki_pages p ON f.page_id = p.page_id JOIN wiki_projects j ON p.project_id = j.project_id
WHERE j.project_name IS NOT NULL AND p.page_name IS NOT NULL
GROUP BY 1, 2 ORDER BY sum(f.all_access_views) DESC NULLS LAST, 1, 2 LIMIT 2
"""


def build_warehouse_layers(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create the staging, detail and mart layers with their tables; return their column catalogue.

    Afterwards ``SELECT ... FROM ods.fct_views`` works in the session's SQL.  A
    second run replaces the tables by equal ones.
    """
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    catalogue.create_layers(spark)
    catalogue.fill_layers(wh)
    return catalogue.column_catalogue(spark)


def report_after_load(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                      subperiod: str = "week", period: str = "quarter", first_day: str = REPORT_DAYS[0],
                      last_day: str = REPORT_DAYS[1]) -> DataFrame:
    """Load the lake into the facts, then report on the two most viewed pages in SQL.

    The report is the table function ``rank_correlation``, which stays in the
    session for other pages, units and days.
    """
    prepare(spark)
    wh = warehouse_for(spark, root, warehouse)
    replace_facts_from_lake(wh, wh.read("raw_views"))
    catalogue.publish(wh)
    pages = [name for row in spark.sql(BUSIEST_NAMED_PAGES_SQL).collect() for name in row]
    pages += [""] * (4 - len(pages))  # fewer than two pages pair with nothing
    return spark.sql("SELECT * FROM rank_correlation(:subperiod, :period, :project_1, :page_1, :project_2, :page_2, :first, :last)",
                     args={"subperiod": subperiod, "period": period, "project_1": pages[0], "page_1": pages[1],
                           "project_2": pages[2], "page_2": pages[3], "first": first_day, "last": last_day})


# ---------------------------------------------------------------------------
# The same result stated in SQL over the source tables, used as a test.

REPORT_OVER_LOADED_LAKE_SQL = """
WITH latest AS (
    SELECT project, page, CAST(timestamp AS DATE) AS day,
           arg_max_null(all_access_views, window_start) AS views
    FROM raw_views GROUP BY ALL
),
named AS (
    SELECT p.page_id, j.project_name AS project, p.page_name AS page
    FROM wiki_pages p JOIN wiki_projects j ON p.project_id = j.project_id
),
facts AS (
    SELECT n.project, n.page, f.view_date AS day, f.all_access_views AS views
    FROM page_views f JOIN named n ON f.page_id = n.page_id
    WHERE (n.project, n.page, f.view_date) NOT IN (SELECT (project, page, day) FROM latest)
    UNION ALL SELECT * FROM latest
),
top AS (
    SELECT project, page, row_number() OVER (ORDER BY sum(views) DESC NULLS LAST, project, page) AS place
    FROM facts GROUP BY project, page QUALIFY place <= 2
),
sums AS (
    SELECT date_trunc('quarter', a.day) AS period, date_trunc('week', a.day) AS week, sum(a.views) AS a, sum(b.views) AS b
    FROM (SELECT * FROM facts JOIN top USING (project, page) WHERE place = 1) a
    JOIN (SELECT * FROM facts JOIN top USING (project, page) WHERE place = 2) b ON a.day = b.day
    WHERE a.day BETWEEN DATE '2020-01-01' AND DATE '2026-01-01' GROUP BY ALL
),
ranked AS (
    SELECT period, rank() OVER (PARTITION BY period ORDER BY a NULLS LAST) AS a,
           rank() OVER (PARTITION BY period ORDER BY b NULLS LAST) AS b FROM sums
)
SELECT CAST(period AS TIMESTAMPTZ) AS period,
       CASE WHEN var_pop(a) * var_pop(b) > 0 THEN covar_pop(a, b) / sqrt(var_pop(a) * var_pop(b)) END AS spearman_correlation
FROM ranked GROUP BY period
"""
