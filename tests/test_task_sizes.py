"""Tasks over the facts stay small: a larger table is dealt over more of them."""

import datetime as dt

import pytest

from viewhouse.operators import integrity, joins, traffic
from viewhouse.schemas import TABLES

DAY = dt.date(2024, 1, 5)


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    facts = [(DAY + dt.timedelta(days=i % 5), i % 20, 1, 1, None, None if i % 2 else 2) for i in range(60)]
    return (spark.createDataFrame(facts, TABLES["page_views"]),
            spark.createDataFrame([(i, 1, f"P{i}") for i in range(10)] * 2, TABLES["wiki_pages"]),
            spark.createDataFrame([(1, "en")], TABLES["wiki_projects"]))


def test_distinct_facts_are_found_in_small_tasks(tables):
    found = integrity.distinct_facts(tables[0])
    assert found.count() == 20 and found.rdd.getNumPartitions() == 7


def test_daily_views_count_repeated_rows_and_each_page_once(tables):
    found = traffic.project_daily_views(*tables)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("en", DAY + dt.timedelta(days=i), 12, 2, 6) for i in range(5)]
    assert "hashpartitioning(page_id" in found._jdf.queryExecution().toString() and "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
