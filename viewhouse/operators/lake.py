"""The raw lake against the warehouse: inventory, reconciliation, completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.functions.names import has_blank_edges
from viewhouse.operators.dimensions import named_pages
from viewhouse.operators.intervals import successes

PARTITION = ["project", "page", "window_start"]


def window_rows(raw_views: DataFrame, project: str, page: str, window_start) -> DataFrame:
    """Rows of one page and window, every column with its declared type."""
    return raw_views.where((F.col("project") == F.lit(project)) & (F.col("page") == F.lit(page))
                           & (F.col("window_start") == F.lit(window_start)))


def partition_inventory(raw_views: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per lake (project, page, window): rows, day span, channel gaps, loaded flag."""
    stats = raw_views.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").cast("date").alias("first_day"),
        F.max("timestamp").cast("date").alias("last_day"),
        F.count_if(F.col("all_access_views").isNull()).alias("null_total_rows"),
        F.count_if(F.col("mobile_web_views").isNull()).alias("mobile_web_missing"),
        F.count_if(F.col("mobile_app_views").isNull()).alias("mobile_app_missing"))
    loaded = (successes(load_log, "load")
              .select(F.col("project_name").alias("project"), F.col("page_name").alias("page"),
                      "window_start").distinct().withColumn("loaded", F.lit(True)))
    return (stats.join(loaded, PARTITION, "left")
            .withColumn("loaded", F.coalesce("loaded", F.lit(False))))


def lake_page_ids(raw_views: DataFrame, wiki_pages: DataFrame, wiki_projects: DataFrame) -> DataFrame:
    """Lake rows with the page id of their exact (project, page) names; unknown pages drop."""
    ids = named_pages(wiki_pages, wiki_projects).select(
        F.col("project_name").alias("project"), F.col("page_name").alias("page"), "page_id")
    return raw_views.join(ids, ["project", "page"])


def reconciliation(raw_views: DataFrame, page_views: DataFrame, wiki_pages: DataFrame,
                   wiki_projects: DataFrame) -> DataFrame:
    """Per (page_id, day) known to the lake: copies and totals on each side."""
    lake = lake_page_ids(raw_views, wiki_pages, wiki_projects).withColumn(
        "day", F.col("timestamp").cast("date"))
    lake_side = lake.groupBy("page_id", "day").agg(
        F.count(F.lit(1)).alias("lake_rows"),
        F.max(F.struct("window_start", "all_access_views")).alias("latest"))
    fact_side = page_views.groupBy("page_id", F.col("view_date").alias("day")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("all_access_views").alias("fact_min_total"),
        F.max("all_access_views").alias("fact_max_total"))
    return lake_side.join(fact_side, ["page_id", "day"], "left").select(
        "page_id", "day", "lake_rows", F.col("latest.all_access_views").alias("lake_total"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "fact_min_total", "fact_max_total")


def unresolved_pages(raw_views: DataFrame, wiki_pages: DataFrame, wiki_projects: DataFrame) -> DataFrame:
    """Lake (project, page) pairs the dimensions do not know yet."""
    pairs = raw_views.groupBy("project", "page").agg(
        F.count_distinct("window_start").alias("windows"), F.count(F.lit(1)).alias("rows"))
    known = named_pages(wiki_pages, wiki_projects).select(
        F.col("project_name").alias("project"), F.col("page_name").alias("page"))
    projects = wiki_projects.select(F.col("project_name").alias("project")).distinct() \
        .withColumn("project_known", F.lit(True))
    unknown = pairs.join(known, ["project", "page"], "left_anti")
    return unknown.join(projects, "project", "left").select(
        "project", "page", F.coalesce("project_known", F.lit(False)).alias("project_known"),
        "windows", "rows")


def load_completeness(load_log: DataFrame, page_views: DataFrame, wiki_pages: DataFrame,
                      wiki_projects: DataFrame) -> DataFrame:
    """Per loaded page window: expected days against fact days and rows.

    Windows meet facts through the months they touch (a bucketed range
    join): each fact row meets only the few windows covering its month, never
    every window of its page.
    """
    windows = (successes(load_log, "load")
               .select("project_name", "page_name", "window_start", "window_end").distinct())
    windows = windows.join(named_pages(wiki_pages, wiki_projects), ["project_name", "page_name"]) \
        .select("page_id", "window_start", "window_end")
    buckets = windows.withColumn("month", F.explode(F.sequence(
        F.trunc("window_start", "MM"), F.trunc("window_end", "MM"), F.expr("INTERVAL 1 MONTH"))))
    daily = page_views.where(F.col("page_id").isNotNull() & F.col("view_date").isNotNull()) \
        .groupBy("page_id", "view_date").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("all_access_views").isNull()).alias("n_null")) \
        .withColumn("month", F.trunc("view_date", "MM"))
    inside = buckets.join(daily, ["page_id", "month"]).where(
        F.col("view_date").between(F.col("window_start"), F.col("window_end")))
    stats = inside.groupBy("page_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("fact_days"), F.sum("n").alias("fact_rows"),
        F.sum("n_null").alias("null_total_rows"))
    return windows.join(stats, ["page_id", "window_start", "window_end"], "left").select(
        "page_id", "window_start", "window_end",
        (F.datediff("window_end", "window_start") + 1).alias("expected_days"),
        F.coalesce("fact_days", F.lit(0)).cast("long").alias("fact_days"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce("null_total_rows", F.lit(0)).cast("long").alias("null_total_rows"))


def watchlist_name_issues(watchlist: DataFrame, wiki_projects: DataFrame) -> DataFrame:
    """Tracking requests by first issue: missing, blank-edged, spaced or unknown project."""
    projects = wiki_projects.select("project_name").distinct().withColumn("known", F.lit(True))
    judged = watchlist.join(projects, "project_name", "left")
    name = F.col("page_name")
    issue = (F.when(name.isNull(), F.lit("null_name"))
             .when(has_blank_edges(name), F.lit("blank_edges"))
             .when(name.contains(" "), F.lit("spaces"))
             .when(F.col("known").isNull(), F.lit("unknown_project")))
    return (judged.select(issue.alias("issue"), "project_name").where(F.col("issue").isNotNull())
            .groupBy("issue", "project_name").agg(F.count(F.lit(1)).alias("rows")))


