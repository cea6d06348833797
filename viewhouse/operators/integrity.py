"""Key and reference integrity of the warehouse, checked and enforced as set jobs.

Parquet tables hold no constraints, so primary, natural and foreign keys are
audited with aggregations and anti-joins, and cascading deletes and updates
are carried out as rewrites in child-first order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.operators.joins import dealt
from viewhouse.operators.keys import dense_positions

FACT_COLUMNS = ["view_date", "page_id", "desktop_views", "mobile_web_views",
                "mobile_app_views", "all_access_views"]


def _violations(df: DataFrame, id_col: str, name_value, name_present) -> DataFrame:
    null_ids = (df.where(F.col(id_col).isNull()).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 0)
                .select(F.lit("null_id").alias("rule"), F.lit(None).cast("string").alias("value"), "rows"))
    dup_ids = (df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("rows"))
               .where(F.col("rows") > 1)
               .select(F.lit("duplicate_id").alias("rule"), F.col(id_col).cast("string").alias("value"), "rows"))
    dup_names = (df.where(name_present).groupBy(name_value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                 .where(F.col("rows") > 1)
                 .select(F.lit("duplicate_name").alias("rule"), "value", "rows"))
    return null_ids.unionByName(dup_ids).unionByName(dup_names)


def project_key_violations(wiki_projects: DataFrame) -> DataFrame:
    """NULL or repeated project ids and repeated project names (NULL names never collide)."""
    return _violations(wiki_projects, "project_id", F.col("project_name"),
                       F.col("project_name").isNotNull())


def page_key_violations(wiki_pages: DataFrame) -> DataFrame:
    """NULL or repeated page ids and repeated (project_id, page_name) pairs."""
    value = F.concat(F.col("project_id").cast("string"), F.lit("/"), F.col("page_name"))
    present = F.col("project_id").isNotNull() & F.col("page_name").isNotNull()
    return _violations(wiki_pages, "page_id", value, present)


def pages_without_project(wiki_pages: DataFrame, wiki_projects: DataFrame) -> DataFrame:
    """Pages whose non-NULL project id matches no project."""
    return (wiki_pages.where(F.col("project_id").isNotNull())
            .join(wiki_projects.select("project_id"), "project_id", "left_anti")
            .select("page_id", "project_id", "page_name"))


def facts_without_page(page_views: DataFrame, wiki_pages: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL page id matches no page."""
    return (page_views.where(F.col("page_id").isNotNull())
            .join(wiki_pages.select("page_id"), "page_id", "left_anti"))


def missing_page_summary(page_views: DataFrame, wiki_pages: DataFrame) -> DataFrame:
    """Per unknown page id: violating rows and their date span."""
    return facts_without_page(page_views, wiki_pages).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("view_date").alias("first_date"),
        F.max("view_date").alias("last_date"))


def purge_orphans(page_views: DataFrame, wiki_pages: DataFrame) -> DataFrame:
    """Facts without those pointing at unknown pages (NULL page ids stay)."""
    known = wiki_pages.select("page_id").where(F.col("page_id").isNotNull()).distinct()
    orphan = F.col("page_id").isNotNull() & F.col("known").isNull()
    tagged = page_views.join(known.withColumn("known", F.lit(True)), "page_id", "left")
    return tagged.where(~orphan).select(*FACT_COLUMNS)


def distinct_facts(page_views: DataFrame) -> DataFrame:
    """Each distinct fact row once; NULLs compare equal."""
    return dealt(page_views.select(*FACT_COLUMNS), *FACT_COLUMNS).distinct()


def fact_key_conflicts(page_views: DataFrame) -> DataFrame:
    """(page_id, view_date) keys held by more than one row, and whether copies agree.

    Identical rows collapse first, then keys are counted, so a key repeated a
    million times costs one partial aggregate per task.
    """
    copies = dealt(page_views.select(*FACT_COLUMNS), *FACT_COLUMNS).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = copies.groupBy("page_id", "view_date").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("all_access_views").alias("min_total"), F.max("all_access_views").alias("max_total"))
    return per_key.where(F.col("rows") > 1)


def cascade_delete(wiki_projects: DataFrame, wiki_pages: DataFrame, page_views: DataFrame,
                   project_name: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Delete a project, its pages and their facts.

    Returns, per table, (rows kept, rows deleted).  NULL and unknown
    references are never deleted.
    """
    gone_projects = wiki_projects.where(F.col("project_name") == F.lit(project_name))
    ids = gone_projects.select("project_id").where(F.col("project_id").isNotNull()).distinct()
    gone_pages = wiki_pages.join(ids, "project_id", "left_semi")
    page_ids = gone_pages.select("page_id").where(F.col("page_id").isNotNull()).distinct()
    return {
        "wiki_projects": (wiki_projects.where(~F.coalesce(F.col("project_name") == F.lit(project_name),
                                                          F.lit(False))), gone_projects),
        "wiki_pages": (wiki_pages.join(ids, "project_id", "left_anti"), gone_pages),
        "page_views": (page_views.join(page_ids, "page_id", "left_anti"),
                       page_views.join(page_ids, "page_id", "left_semi")),
    }


def renumber_pages(wiki_pages: DataFrame, page_views: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dense 1-based page ids in old-id order, carried to the facts.

    Returns (pages with new ids, facts with new ids, mapping old_page_id,
    new_page_id, fact_rows).  Facts with NULL or unknown page ids keep them.
    """
    mapping = dense_positions(wiki_pages.select(F.col("page_id").alias("old_page_id"))
                              .where(F.col("old_page_id").isNotNull()),
                              "old_page_id", "new_page_id")
    pages = (wiki_pages.join(mapping, wiki_pages["page_id"] == mapping["old_page_id"], "left")
             .select(F.coalesce("new_page_id", "page_id").alias("page_id"), "project_id", "page_name"))
    facts = (page_views.join(mapping, page_views["page_id"] == mapping["old_page_id"], "left")
             .select("view_date", F.coalesce("new_page_id", "page_id").alias("page_id"),
                     *FACT_COLUMNS[2:]))
    fact_counts = page_views.groupBy(F.col("page_id").alias("old_page_id")).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    summary = (mapping.join(fact_counts, "old_page_id", "left")
               .select("old_page_id", "new_page_id",
                       F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")))
    return pages, facts, summary
