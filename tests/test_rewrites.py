"""Rewrites of partitioned tables lose no row they should keep."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewhouse.schemas import TABLES
from viewhouse.session import scratch_path
from viewhouse.sources.warehouse import Warehouse

JAN, FEB = dt.date(2024, 1, 5), dt.date(2024, 2, 5)


@pytest.fixture
def facts(spark):
    warehouse = Warehouse(spark, scratch_path(spark, "rewrites"))
    rows = [(JAN, 1, 1, 1, 1, 3), (FEB, 1, 2, 2, 2, 6), (None, 1, 3, 3, 3, 9), (None, 2, 4, 4, 4, 12)]
    warehouse.append("page_views", spark.createDataFrame(rows, TABLES["page_views"]))
    return warehouse


def contents(warehouse):
    return sorted((str(r.view_date), r.page_id, r.desktop_views) for r in warehouse.read("page_views").collect())


def test_replacing_a_row_without_date_keeps_the_others(spark, facts):
    new = spark.createDataFrame([(None, 1, 7, 0, 0, 7)], TABLES["page_views"])
    facts.replace_rows("page_views", new, ["view_date", "page_id"])
    assert contents(facts) == [(str(JAN), 1, 1), (str(FEB), 1, 2), ("None", 1, 7), ("None", 2, 4)]


def test_overwrite_empties_months_without_rows(spark, facts):
    facts.overwrite("page_views", facts.read("page_views").where(F.col("view_date") == F.lit(FEB)))
    assert contents(facts) == [(str(FEB), 1, 2)]


def test_failed_overwrite_keeps_the_old_rows(facts):
    before = contents(facts)
    broken = facts.read("page_views").withColumn("desktop_views", F.raise_error(F.lit("broken on purpose")).cast("int"))
    with pytest.raises(Exception, match="broken on purpose"):
        facts.overwrite("page_views", broken)
    assert contents(facts) == before
