"""Traffic marts over the fact table: monthly, daily and per-page views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewhouse.functions.calendar import to_date_value
from viewhouse.operators.intervals import successes
from viewhouse.operators.joins import dealt
from viewhouse.operators.ranking import competition_rank


def facts_with_names(page_views: DataFrame, wiki_pages: DataFrame,
                     wiki_projects: DataFrame) -> DataFrame:
    """Facts joined to their page and project; rows of unknown pages drop out.

    The two dimensions are joined first (they are small next to the facts),
    so the fact table meets one already-named page table; adaptive execution
    broadcasts it when it is small and splits skewed page ids otherwise.
    """
    named = (wiki_pages.select("page_id", "project_id", "page_name")
             .join(wiki_projects.select("project_id", "project_name"), "project_id"))
    return page_views.join(named.select("page_id", "project_name", "page_name"), "page_id")


def _nulls(col: str):
    return F.count_if(F.col(col).isNull())


def monthly_channel_totals(page_views: DataFrame, wiki_pages: DataFrame,
                           wiki_projects: DataFrame) -> DataFrame:
    """Views per project, month and access channel, with row and page counts."""
    facts = facts_with_names(page_views, wiki_pages, wiki_projects)
    return facts.groupBy("project_name", F.trunc("view_date", "MM").alias("month")).agg(
        F.sum("desktop_views").alias("desktop"),
        F.sum("mobile_web_views").alias("mobile_web"),
        F.sum("mobile_app_views").alias("mobile_app"),
        F.sum("all_access_views").alias("all_access"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_id").alias("pages"))


def project_daily_views(page_views: DataFrame, wiki_pages: DataFrame,
                        wiki_projects: DataFrame) -> DataFrame:
    """Total views per project and day across its pages.

    Rows meet by page and day first, in tasks of bounded size, so that counting
    the pages of a day needs no set of them.
    """
    views = dealt(page_views.select("page_id", "view_date", "all_access_views"), "page_id", "view_date")
    facts = facts_with_names(views, wiki_pages, wiki_projects)
    by_page = facts.groupBy("project_name", "view_date", "page_id").agg(
        F.sum("all_access_views").alias("views"), _nulls("all_access_views").alias("nulls"))
    return by_page.groupBy("project_name", "view_date").agg(
        F.sum("views").alias("all_access"),
        F.count("page_id").alias("pages"),
        F.sum("nulls").alias("null_total_rows"))


def rank_pages_by_month(page_views: DataFrame, wiki_pages: DataFrame,
                        wiki_projects: DataFrame) -> DataFrame:
    """Pages of each project ranked by monthly total views, busiest first.

    Competition ranking: equal totals share the lowest rank, NULL totals last.
    A project may hold a large share of all pages, so the ranking is spread
    over range partitions instead of one window task per project and month.
    """
    facts = facts_with_names(page_views, wiki_pages, wiki_projects)
    totals = facts.groupBy("project_name", F.trunc("view_date", "MM").alias("month"), "page_id").agg(
        F.sum("all_access_views").alias("total"))
    return competition_rank(totals, ["project_name", "month"], "total", descending=True)


def channel_gaps(page_views: DataFrame) -> DataFrame:
    """Per page and month, fact rows whose total is missing for lack of a channel."""
    facts = page_views.where(F.col("page_id").isNotNull() & F.col("view_date").isNotNull())
    counts = facts.groupBy("page_id", F.trunc("view_date", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        _nulls("mobile_web_views").alias("web_missing"),
        _nulls("mobile_app_views").alias("app_missing"),
        _nulls("all_access_views").alias("total_missing"))
    return counts.where(F.col("total_missing") > 0)


def missing_fact_days(page_views: DataFrame, wiki_pages: DataFrame) -> DataFrame:
    """Days inside each page's loaded history that have no fact row.

    Distinct (page, day) pairs are formed first - a page has at most one per
    calendar day, whatever its copies - and only then ordered per page, so
    the window sees a calendar-bounded group even for the busiest page.  Each
    gap between consecutive days expands into just its missing days.
    """
    days = (page_views.where(F.col("page_id").isNotNull() & F.col("view_date").isNotNull())
            .join(wiki_pages.select("page_id"), "page_id", "left_semi")
            .select("page_id", "view_date").distinct())
    following = Window.partitionBy("page_id").orderBy("view_date")
    gaps = (days.withColumn("next_day", F.lead("view_date").over(following))
            .where(F.datediff("next_day", "view_date") > 1))
    return gaps.select(
        "page_id",
        F.explode(F.sequence(F.date_add("view_date", 1), F.date_sub("next_day", 1))).alias("day"))


def page_series(page_views: DataFrame, wiki_pages: DataFrame, wiki_projects: DataFrame,
                project_name: str, page_name: str,
                start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One named page's fact rows within a date range (both ends included)."""
    start, end = to_date_value(start), to_date_value(end)
    facts = page_views.where(F.col("view_date").between(F.lit(start), F.lit(end)))
    pages = wiki_pages.where(F.col("page_name") == F.lit(page_name))
    projects = wiki_projects.where(F.col("project_name") == F.lit(project_name))
    named = pages.join(projects, "project_id").select("page_id", "project_name", "page_name")
    return facts.join(named, "page_id").select(
        "project_name", "page_name", "view_date", "desktop_views", "mobile_web_views",
        "mobile_app_views", "all_access_views")


def period_starts(page_views: DataFrame) -> DataFrame:
    """Every distinct fact date with the start of each calendar unit containing it."""
    from viewhouse.functions.calendar import period_start

    days = page_views.where(F.col("view_date").isNotNull()).select(F.col("view_date").alias("day")).distinct()
    units = ("week", "month", "quarter", "year", "decade", "century", "millennium")
    return days.select("day", *[period_start(unit, "day").alias(unit) for unit in units])


def weekly_view_changes(page_views: DataFrame) -> DataFrame:
    """Each page's weekly total next to the total of the week before.

    Weeks start on Monday.  The previous week is found with an equi-join on
    (page, week - 7 days) rather than a window over the page's history, so
    a page with a very long history is never sorted in one task.  Columns:
    page_id, week, total, previous_total (NULL when that week has no rows)
    and change.
    """
    weekly = (page_views.where(F.col("page_id").isNotNull() & F.col("view_date").isNotNull())
              .groupBy("page_id", F.trunc("view_date", "week").alias("week"))
              .agg(F.sum("all_access_views").alias("total")))
    previous = weekly.select("page_id", F.date_add("week", 7).alias("week"),
                             F.col("total").alias("previous_total"))
    return weekly.join(previous, ["page_id", "week"], "left").select(
        "page_id", "week", "total", "previous_total",
        (F.col("total") - F.col("previous_total")).alias("change"))


def mobile_share_by_month(page_views: DataFrame, wiki_pages: DataFrame,
                          wiki_projects: DataFrame) -> DataFrame:
    """Share of views from the two mobile channels per project and month.

    Only fact rows where all three channels reported count, so a missing
    channel never biases the share.  Columns: project_name, month,
    complete_rows, mobile_views, all_views and mobile_share (NULL when no
    views).
    """
    facts = facts_with_names(page_views, wiki_pages, wiki_projects).where(
        F.col("desktop_views").isNotNull() & F.col("mobile_web_views").isNotNull()
        & F.col("mobile_app_views").isNotNull())
    mobile = F.col("mobile_web_views").cast("long") + F.col("mobile_app_views").cast("long")
    views = F.col("desktop_views").cast("long") + mobile
    totals = facts.groupBy("project_name", F.trunc("view_date", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("complete_rows"), F.sum(mobile).alias("mobile_views"),
        F.sum(views).alias("all_views"))
    return totals.withColumn("mobile_share", F.try_divide(F.col("mobile_views").cast("double"),
                                                          F.col("all_views").cast("double")))


def view_spikes(page_views: DataFrame, wiki_pages: DataFrame, wiki_projects: DataFrame, days: int = 28,
                least_days: int = 14, times: float = 5.0) -> DataFrame:
    """Days on which a page had ``times`` its usual views or more.

    Usual is the median of the ``days`` calendar days before, of which ``least_days``
    must have a value.  A page's views of a day are the largest among its rows of
    that day, so repeated rows change nothing.
    """
    daily = (page_views.where("page_id is not null and view_date is not null").groupBy("page_id", "view_date")
             .agg(F.max("all_access_views").alias("views")).where("views is not null"))
    before = Window.partitionBy("page_id").orderBy(F.datediff("view_date", F.lit("1970-01-01"))).rangeBetween(-days, -1)
    known = daily.withColumn("known", F.array_sort(F.collect_list("views").over(before)))  # at most ``days`` values
    n = F.size("known")
    middle = [F.get("known", F.floor(at).cast("int")).cast("double") for at in ((n - 1) / 2, n / 2)]
    baseline = known.where(n >= least_days).withColumn("baseline", (middle[0] + middle[1]) / 2).drop("known")
    spikes = baseline.where((F.col("baseline") > 0) & (F.col("views") >= times * F.col("baseline")))
    names = wiki_pages.join(wiki_projects, "project_id", "left").select("page_id", "project_name", "page_name")
    return spikes.join(names, "page_id", "left").select(
        "page_id", "view_date", "project_name", "page_name", "views", "baseline", (F.col("views") / F.col("baseline")).alias("ratio"))


def complete_series(page_views: DataFrame, load_log: DataFrame, wiki_pages: DataFrame, wiki_projects: DataFrame) -> DataFrame:
    """A row for every known page and loaded day, with 0 where a channel had no views.

    The API lists no item for a day without views, so a missing count on a loaded
    day means none.  A day is loaded if a successful load covers it or facts exist;
    days never loaded have no row.  ``filled_channels`` counts the zeros put in.
    """
    names = wiki_pages.join(wiki_projects, "project_id").select("project_name", "page_name", "page_id")
    windows = successes(load_log, "load").where("window_start < window_end").select(
        "project_name", "page_name", "window_start", "window_end").distinct()
    covered = windows.join(names, ["project_name", "page_name"]).select(
        "page_id", F.explode(F.sequence("window_start", F.date_sub("window_end", 1))).alias("view_date"))
    facts = page_views.where("view_date IS NOT NULL").join(wiki_pages.select("page_id"), "page_id", "left_semi")
    channels = ["desktop_views", "mobile_web_views", "mobile_app_views"]
    days = facts.select("page_id", "view_date", *channels).unionByName(covered, allowMissingColumns=True)
    best = days.groupBy("page_id", "view_date").agg(*[F.max(c).alias(c) for c in channels])
    filled = [F.coalesce(c, F.lit(0)) for c in channels]
    return best.select(
        "page_id", "view_date", *[value.alias(c) for value, c in zip(filled, channels)],
        sum((value.cast("long") for value in filled[1:]), filled[0].cast("long")).alias("all_access_views"),
        sum((F.col(c).isNull().cast("int") for c in channels[1:]), F.col(channels[0]).isNull().cast("int")).alias("filled_channels"))
