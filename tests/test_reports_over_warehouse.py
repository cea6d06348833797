"""Reports and audits read the tables that the loads write."""

import datetime as dt

import pytest

from tests.tables import write_tables
from viewhouse.plans import audits, reports
from viewhouse.sources.warehouse import Warehouse

JANUARY = dt.date(2024, 1, 1)


def _lake_rows(page, views):
    """Invented weekly counts of one page, from the first Monday of 2024."""
    days = [JANUARY + dt.timedelta(weeks=i) for i in range(len(views))]
    return [("en", page, JANUARY, dt.datetime.combine(day, dt.time()), v, 0, 0, v) for day, v in zip(days, views)]


def test_a_missing_warehouse_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="page_views"):
        reports.channel_gaps(spark, "", warehouse=Warehouse(spark, str(tmp_path / "nothing")))


def test_pages_without_a_name_give_an_empty_report(spark, tmp_path):
    facts = [(JANUARY, page, 1, 1, 1, 3) for page in (1, 2)]
    root = write_tables(spark, str(tmp_path), page_views=facts, wiki_projects=[(1, "en")],
                        wiki_pages=[(1, 1, "A"), (2, 1, None)])
    assert reports.rank_correlation_report(spark, root).count() == 0
    assert reports.pearson_correlation_by_period(spark, root).count() == 0
