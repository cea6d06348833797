"""Properties that hold on real-sized tables: symmetry, bounds, refresh = rebuild."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.oracle import data_dir
from viewhouse.plans import marts, reports
from viewhouse.sources.tables import read_table
from viewhouse.sources.warehouse import Warehouse


def _pages(spark, root):
    from viewhouse.operators.correlation import busiest_pages

    views, pages, projects = (read_table(spark, root, n) for n in ("page_views", "wiki_pages", "wiki_projects"))
    top = busiest_pages(views, pages, projects, 3).collect()
    return [(r["project_name"], r["page_name"]) for r in top]


def test_report_is_symmetric_and_bounded(spark):
    root = data_dir("sf0.01")
    (p1, g1), (p2, g2), (p3, g3) = _pages(spark, root)
    for a, b in [((p1, g1), (p2, g2)), ((p2, g2), (p3, g3))]:
        ab = {r[0]: r[1] for r in reports.rank_correlation_report(spark, root, pages=(*a, *b)).collect()}
        ba = {r[0]: r[1] for r in reports.rank_correlation_report(spark, root, pages=(*b, *a)).collect()}
        assert ab.keys() == ba.keys() and ab
        for period, value in ab.items():
            assert (value is None) == (ba[period] is None)
            if value is not None:
                assert abs(value - ba[period]) < 1e-9 and -1 - 1e-9 <= value <= 1 + 1e-9


def test_refreshing_every_day_equals_rebuild(spark, tmp_path):
    root = data_dir("sf0.01")
    seed = str(tmp_path / "seed")
    events = read_table(spark, root, "quake_events")
    events.write.parquet(os.path.join(seed, "quake_events.parquet"))
    first, last = events.select(F.min("time"), F.max("time")).first()
    first, last = dt.date.fromisoformat(first[:10]), dt.date.fromisoformat(last[:10])
    refreshed = Warehouse(spark, str(tmp_path / "refreshed"), seed=seed)
    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"), seed=seed)
    got = marts.refresh_count_mart(spark, seed, first, last, warehouse=refreshed)
    want = marts.rebuild_count_mart(spark, seed, warehouse=rebuilt).where(F.col("date").isNotNull())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = marts.refresh_count_mart(spark, seed, first, last, warehouse=refreshed)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
