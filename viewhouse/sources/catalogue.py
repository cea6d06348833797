"""The warehouse for SQL users: typed tables by name, and the reports as table functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewhouse.session import scratch_path
from viewhouse.sources.warehouse import Warehouse

STAGING, DETAIL, MARTS = "stg", "ods", "dm"

# Named tables of the layers: their source and what each column is called there.
LAYERED_TABLES: dict[str, tuple[str, dict[str, str]]] = {
    "ods.projects": ("wiki_projects", {"id": "project_id", "project_name": "project_name"}),
    "ods.pages": ("wiki_pages", {"id": "page_id", "project_id": "project_id", "page_name": "page_name"}),
    "ods.fct_views": ("page_views", {"timestamp": "view_date"} | {name: name for name in (
        "page_id", "desktop_views", "mobile_web_views", "mobile_app_views", "all_access_views")}),
    "ods.fct_earthquake": ("quake_events", {name: name for name in (
        "event_id", "time", "mag", "mag_type", "place", "latitude", "longitude", "depth_km", "net", "status", "updated",
        "ingested_at")}),
    "dm.fct_count_day_earthquake": ("quake_day_counts", {"date": "date", "count": "count"}),
    "dm.fct_avg_day_earthquake": ("quake_day_avgs", {"date": "date", "avg": "avg"}),
}

# Rows of large tables lie in this order over their files, so that a look-up reads few of them.
CLUSTERING = {"ods.fct_views": ["timestamp", "page_id"], "ods.fct_earthquake": ["time"]}


def create_layers(spark: SparkSession) -> None:
    """Create the layers, and drop the staging tables that earlier runs left behind.

    Staging tables are only names for files in the cluster's scratch folder, so
    dropping one deletes no data.
    """
    for layer in (STAGING, DETAIL, MARTS):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    for row in spark.sql(f"SHOW TABLES IN {STAGING}").collect():
        if not row["isTemporary"]:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": f"{STAGING}.`{row['tableName']}`"})


def create_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Declare an empty table with its types; a table of that name gives way, its files stay."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def fill_layers(wh: Warehouse) -> None:
    """Fill every layered table from the warehouse.

    New rows are complete as a staging table before the name moves to them, so
    that a stopped run leaves each table either as it was or new.
    """
    spark = wh.spark
    for name, (source, columns) in LAYERED_TABLES.items():
        rows = wh.read(source, required=True).select(*[F.col(own).alias(new) for new, own in columns.items()])
        if name in CLUSTERING:
            rows = rows.repartitionByRange(*CLUSTERING[name]).sortWithinPartitions(*CLUSTERING[name])
        staged, path = f"{STAGING}.{name.partition('.')[2]}", scratch_path(spark, "layers")
        create_table(spark, staged, rows.schema, path)
        rows.write.insertInto(staged)
        create_table(spark, name, rows.schema, path)
        spark.sql(f"DROP TABLE {staged}")


def column_catalogue(spark: SparkSession) -> DataFrame:
    """One row per column of the layered tables, read back by name, with row and NULL counts."""
    found = None
    for name in LAYERED_TABLES:
        table, (layer, short) = spark.table(name), name.split(".")
        counts = table.agg(F.count("*").alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls_{i}")
                                                        for i, c in enumerate(table.columns)])
        columns = F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
                     F.lit(field.dataType.simpleString()).alias("data_type"), F.col("rows"), F.col(f"nulls_{i}").alias("nulls"))
            for i, field in enumerate(table.schema)]))
        rows = counts.select(F.lit(layer).alias("layer"), F.lit(short).alias("table_name"), columns.alias("c")).select(
            "layer", "table_name", "c.*")
        found = rows if found is None else found.unionByName(rows)
    return found


PERIOD_START_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION period_start(unit STRING, day DATE) RETURNS DATE
COMMENT 'First day of the calendar unit that holds a day; weeks start on Monday'
RETURN CASE
    WHEN lower(trim(unit)) IN ('week', 'month', 'quarter', 'year') THEN trunc(day, trim(unit))
    WHEN lower(trim(unit)) = 'decade' THEN make_date(year(day) - pmod(year(day), 10), 1, 1)
    WHEN lower(trim(unit)) = 'century' THEN make_date((year(day) - 1) div 100 * 100 + 1, 1, 1)
    WHEN lower(trim(unit)) = 'millennium' THEN make_date((year(day) - 1) div 1000 * 1000 + 1, 1, 1)
    WHEN lower(trim(unit)) IN ('microseconds', 'milliseconds', 'second', 'minute', 'hour', 'day') THEN day
    ELSE raise_error(concat('unknown calendar unit ', unit)) END
"""

DATE_BOUND_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION date_bound(text STRING) RETURNS DATE
COMMENT 'A date written as 31.12.2025 or 2025-12-31'
RETURN CASE WHEN text LIKE '%.%' THEN to_date(trim(text), 'd.M.yyyy') ELSE to_date(trim(text), 'yyyy-M-d') END
"""

# Rows of the two pages pair on equal dates without building the pairs: a side's
# sum over them is its daily sum times the other side's rows of that day.
RANK_CORRELATION_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION rank_correlation(
    subperiod STRING, period STRING, project_1 STRING, page_1 STRING, project_2 STRING, page_2 STRING,
    first_day STRING, last_day STRING)
RETURNS TABLE (period TIMESTAMP, spearman_correlation DOUBLE)
COMMENT 'Per period, correlation of the ranks of two pages'' subperiod totals'
RETURN
WITH daily AS (
    SELECT f.view_date AS day,
           sum(f.all_access_views) FILTER (WHERE n.side = 1) AS views_1, count_if(n.side = 1) AS rows_1,
           sum(f.all_access_views) FILTER (WHERE n.side = 2) AS views_2, count_if(n.side = 2) AS rows_2
    FROM page_views f
    JOIN (SELECT p.page_id, asked.side
          FROM wiki_pages p JOIN wiki_projects j ON p.project_id = j.project_id
          JOIN (SELECT 1 AS side, rank_correlation.project_1 AS project_name, rank_correlation.page_1 AS page_name
                UNION ALL SELECT 2, rank_correlation.project_2, rank_correlation.page_2) asked
            ON asked.project_name = j.project_name AND asked.page_name = p.page_name) n ON f.page_id = n.page_id
    WHERE f.view_date BETWEEN date_bound(rank_correlation.first_day) AND date_bound(rank_correlation.last_day)
    GROUP BY f.view_date
),
totals AS (
    SELECT period_start(rank_correlation.period, day) AS start, period_start(rank_correlation.subperiod, day) AS part,
           sum(views_1 * rows_2) AS a, sum(views_2 * rows_1) AS b
    FROM daily WHERE rows_1 > 0 AND rows_2 > 0 GROUP BY 1, 2
),
ranked AS (
    SELECT start, CAST(rank() OVER (PARTITION BY start ORDER BY a ASC NULLS LAST) AS DOUBLE) AS a,
           CAST(rank() OVER (PARTITION BY start ORDER BY b ASC NULLS LAST) AS DOUBLE) AS b
    FROM totals
)
SELECT make_timestamp(year(start), month(start), day(start), 0, 0, 0, 'UTC'),
       try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))
FROM ranked GROUP BY start
"""


def publish(wh: Warehouse, *names: str) -> None:
    """Offer warehouse tables to SQL under their own names, and ``rank_correlation`` over them.

    Names last as long as the session.  They read the tables as they are when asked;
    publish again after a rewrite.
    """
    for name in {*names, "page_views", "wiki_pages", "wiki_projects"}:
        wh.read(name).createOrReplaceTempView(name)
    for function in (PERIOD_START_FUNCTION, DATE_BOUND_FUNCTION, RANK_CORRELATION_FUNCTION):
        wh.spark.sql(function)
