"""Rank and value correlation of page series per calendar period.

The flagship report pairs the rows of two pages that share a date, sums each
side per (period, subperiod), ranks those sums within the period and returns
the Pearson correlation of the two rank columns (a Spearman-style coefficient
that keeps SQL ``rank()`` ties: tied sums share the lowest rank).

Pairing is done without building the pairs.  Every page-1 row of a date pairs
with every page-2 row of that date, so a side's sum over the pairs equals its
own daily sum times the other side's daily row count; repeated rows multiply
exactly as a row join would.  For one pair, a single scan and one
aggregation by date give both sides at once.  For one anchor against every
page, the anchor is reduced to one row per date (sum, row count) - at most
one row per calendar day of its history, a bound known before the job runs -
and broadcast to the rows of all other pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewhouse.functions.calendar import (check_unit, period_start, to_date_value,
                                          utc_midnight)
from viewhouse.operators.joins import bounded_broadcast

# Size of one (date, sum, row count) row of the daily side, in bytes.
DAILY_ROW_BYTES = 48


def pearson(x: Column | str, y: Column | str) -> Column:
    """Population Pearson correlation; NULL for one row or a constant column.

    Written with covariance and variances so that a zero variance gives NULL
    instead of a division error.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def page_ids_named(wiki_pages: DataFrame, wiki_projects: DataFrame,
                   project_name: str, page_name: str) -> DataFrame:
    """Ids of the page with exactly these project and page names."""
    if project_name is None or page_name is None:
        raise ValueError("project and page names must not be NULL")
    projects = wiki_projects.where(F.col("project_name") == F.lit(project_name))
    pages = wiki_pages.where(F.col("page_name") == F.lit(page_name))
    return pages.join(projects, "project_id").select("page_id")


def _in_range(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("view_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("view_date") <= F.lit(end))
    return df


def paired_totals(first_rows: DataFrame, second_rows: DataFrame, keys: list[str],
                  subperiod: str, period: str, first_days_bound: int | None) -> DataFrame:
    """Sums of both sides per (keys, period, subperiod) over date-paired rows.

    ``first_rows`` holds (view_date, all_access_views) of the first series;
    ``second_rows`` holds ``keys`` + (view_date, all_access_views).  Returns
    keys, period, subperiod (dates), a (first side) and b (second side); a
    side whose paired values are all NULL sums to NULL.
    """
    daily = (first_rows.groupBy("view_date")
             .agg(F.sum("all_access_views").alias("a_day"),
                  F.count(F.lit(1)).alias("a_rows")))
    daily = bounded_broadcast(daily, first_days_bound, DAILY_ROW_BYTES)
    paired = second_rows.join(daily, "view_date")
    return (paired
            .groupBy(*keys,
                     period_start(period, "view_date").alias("period"),
                     period_start(subperiod, "view_date").alias("subperiod"))
            .agg(F.sum("a_day").alias("a"),
                 F.sum(F.col("all_access_views").cast("long") * F.col("a_rows")).alias("b")))


def rank_pearson(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Pearson correlation of the ascending ranks of a and b per (keys, period).

    Ties share the lowest rank and NULL sums rank after all values.
    """
    group = Window.partitionBy(*keys, "period")
    ranked = totals.select(
        *keys, "period",
        F.rank().over(group.orderBy(F.col("a").asc_nulls_last())).alias("rank_a"),
        F.rank().over(group.orderBy(F.col("b").asc_nulls_last())).alias("rank_b"))
    return ranked.groupBy(*keys, "period").agg(pearson("rank_a", "rank_b").alias("spearman_correlation"))


def _days_bound(start: dt.date | None, end: dt.date | None) -> int | None:
    if start is None or end is None:
        return None
    return max((end - start).days + 1, 0)


def _resolve(wiki_pages: DataFrame, wiki_projects: DataFrame, project_name: str,
             page_name: str) -> list[int]:
    """Page ids of one exact name pair: a lookup of at most a few dimension rows."""
    return [row["page_id"] for row in
            page_ids_named(wiki_pages, wiki_projects, project_name, page_name).collect()]


def pair_totals(page_views: DataFrame, ids_1: list[int], ids_2: list[int],
                start: dt.date | None, end: dt.date | None,
                subperiod: str, period: str) -> DataFrame:
    """Sums of both pages per (period, subperiod) over their date-paired rows.

    One scan reads the rows of both pages (``page_id IN (...)`` is pushed to
    Parquet, which skips row groups of other pages) and one aggregation by
    date yields each side's daily sum and row count.  A side's sum over the
    pairs of a date is its daily sum times the other side's row count, so no
    join is needed; dates missing from either side have no pairs.
    """
    wanted = list(dict.fromkeys(ids_1 + ids_2))
    facts = _in_range(page_views.select("page_id", "view_date", "all_access_views")
                      .where(F.col("page_id").isin(wanted)), start, end)
    in_1, in_2 = F.col("page_id").isin(ids_1), F.col("page_id").isin(ids_2)
    value = F.col("all_access_views").cast("long")
    daily = facts.groupBy("view_date").agg(
        F.sum(F.when(in_1, value)).alias("a_day"), F.count_if(in_1).alias("a_rows"),
        F.sum(F.when(in_2, value)).alias("b_day"), F.count_if(in_2).alias("b_rows"))
    paired = daily.where((F.col("a_rows") > 0) & (F.col("b_rows") > 0))
    return paired.groupBy(period_start(period, "view_date").alias("period"),
                          period_start(subperiod, "view_date").alias("subperiod")).agg(
        F.sum(F.col("a_day") * F.col("b_rows")).alias("a"),
        F.sum(F.col("b_day") * F.col("a_rows")).alias("b"))


def rank_correlation_report(page_views: DataFrame, wiki_pages: DataFrame,
                            wiki_projects: DataFrame,
                            project_1: str, page_1: str, project_2: str, page_2: str,
                            start: dt.date | str, end: dt.date | str,
                            subperiod: str = "week", period: str = "quarter") -> DataFrame:
    """Per period, correlation of the ranks of two pages' subperiod totals.

    Pages are named by exact project and page names; the date range includes
    both ends.  A week that crosses a quarter boundary counts as two partial
    weeks.  Output: ``period`` (timestamp at 00:00 UTC) and
    ``spearman_correlation``, sorted by period; unknown names give no rows.
    """
    subperiod, period = check_unit(subperiod), check_unit(period)
    start, end = to_date_value(start), to_date_value(end)
    totals = pair_totals(page_views, _resolve(wiki_pages, wiki_projects, project_1, page_1),
                         _resolve(wiki_pages, wiki_projects, project_2, page_2),
                         start, end, subperiod, period)
    report = rank_pearson(totals, [])
    return (report.select(utc_midnight("period").alias("period"), "spearman_correlation")
            .orderBy("period"))


def pearson_by_period(page_views: DataFrame, wiki_pages: DataFrame, wiki_projects: DataFrame,
                      project_1: str, page_1: str, project_2: str, page_2: str,
                      start: dt.date | str, end: dt.date | str,
                      subperiod: str = "week", period: str = "quarter") -> DataFrame:
    """Per period, Pearson correlation of two pages' subperiod totals themselves.

    Subperiods where either total is NULL are left out; fewer than two left,
    or a constant side, gives NULL.
    """
    subperiod, period = check_unit(subperiod), check_unit(period)
    start, end = to_date_value(start), to_date_value(end)
    totals = pair_totals(page_views, _resolve(wiki_pages, wiki_projects, project_1, page_1),
                         _resolve(wiki_pages, wiki_projects, project_2, page_2),
                         start, end, subperiod, period)
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    report = totals.groupBy("period").agg(
        pearson(F.when(both, F.col("a")), F.when(both, F.col("b"))).alias("pearson_correlation"))
    return (report.select(utc_midnight("period").alias("period"), "pearson_correlation")
            .orderBy("period"))


def rank_correlation_against(page_views: DataFrame, wiki_pages: DataFrame, anchor_page_id: int,
                             anchor_first_day: dt.date | None = None,
                             anchor_last_day: dt.date | None = None,
                             subperiod: str = "week", period: str = "quarter") -> DataFrame:
    """The rank report of one anchor page against every other page at once.

    One row per (page_id, period) with at least one date shared with the
    anchor.  ``anchor_first_day``/``anchor_last_day`` (the anchor's date span,
    when known) bound the anchor's daily side so it can be broadcast.
    """
    subperiod, period = check_unit(subperiod), check_unit(period)
    facts = page_views.select("page_id", "view_date", "all_access_views")
    anchor = facts.where(F.col("page_id") == F.lit(anchor_page_id))
    others = (facts.where(F.col("page_id") != F.lit(anchor_page_id))
              .join(wiki_pages.select("page_id"), "page_id", "left_semi"))
    totals = paired_totals(anchor.select("view_date", "all_access_views"), others,
                           ["page_id"], subperiod, period,
                           _days_bound(anchor_first_day, anchor_last_day))
    report = rank_pearson(totals, ["page_id"])
    return report.select("page_id", utc_midnight("period").alias("period"), "spearman_correlation")


def subperiod_totals(page_views: DataFrame, subperiod: str = "week",
                     period: str = "quarter") -> DataFrame:
    """Every page's total views per (period, subperiod), with row counts.

    Columns: page_id, period, subperiod, total (NULLs skipped, NULL when all
    are NULL), rows, null_rows.  Orphan page ids are included.
    """
    subperiod, period = check_unit(subperiod), check_unit(period)
    facts = page_views.where(F.col("page_id").isNotNull() & F.col("view_date").isNotNull())
    return facts.groupBy(
        "page_id",
        period_start(period, "view_date").alias("period"),
        period_start(subperiod, "view_date").alias("subperiod"),
    ).agg(F.sum("all_access_views").alias("total"),
          F.count(F.lit(1)).alias("rows"),
          F.count_if(F.col("all_access_views").isNull()).alias("null_rows"))


def subperiod_ranks(page_views: DataFrame, subperiod: str = "week",
                    period: str = "quarter") -> DataFrame:
    """Competition rank of each page's subperiod totals within its period.

    Ascending, ties share the lowest rank, NULL totals rank last.
    """
    totals = subperiod_totals(page_views, subperiod, period).select(
        "page_id", "period", "subperiod", "total")
    group = Window.partitionBy("page_id", "period").orderBy(F.col("total").asc_nulls_last())
    return totals.withColumn("rank", F.rank().over(group).cast("long"))


def busiest_pages(page_views: DataFrame, wiki_pages: DataFrame, wiki_projects: DataFrame,
                  count: int) -> DataFrame:
    """The ``count`` pages of the page dimension with the most fact rows.

    Ties go to the smaller page id.  Columns: page_id, project_name,
    page_name, fact_rows, first_day, last_day.
    """
    per_page = (page_views.where(F.col("page_id").isNotNull())
                .groupBy("page_id")
                .agg(F.count(F.lit(1)).alias("fact_rows"),
                     F.min("view_date").alias("first_day"),
                     F.max("view_date").alias("last_day")))
    named = wiki_pages.join(wiki_projects, "project_id", "left")
    return (per_page.join(named.select("page_id", "project_name", "page_name"), "page_id")
            .orderBy(F.col("fact_rows").desc(), F.col("page_id").asc())
            .limit(count))
