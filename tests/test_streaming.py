"""Stream jobs on small feeds built here, including a restart from saved progress."""

import datetime as dt
import json

from pyspark.sql import functions as F
from viewhouse.schemas import QUAKE_EVENTS, RAW_VIEWS
from viewhouse.sources.warehouse import Warehouse
from viewhouse.streaming import load, marts

T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _event(event_id, time, mag, hours):
    at = T0 + dt.timedelta(hours=hours)
    return (event_id, time, mag, "ml", None, 0.0, 0.0, 1.0, "xx", "reviewed", at, at)


def _feed(spark, rows, schema, folder, partition_by=None):
    writer = spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def test_marts_stream_counts_late_rows_once_across_restart(spark, tmp_path):
    feed, ckpt = str(tmp_path / "feed"), str(tmp_path / "ckpt")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _feed(spark, [_event("a", "2025-05-01T01:00:00Z", "1.0", 1),
                  _event("b", "2025-05-02T01:00:00Z", None, 2),
                  _event("n", None, "9.0", 3)], QUAKE_EVENTS, feed)
    marts.stream_day_marts(spark, feed, wh, ckpt)
    # a late row for May 1st, delivered 20 days after its event, and a re-delivery
    _feed(spark, [_event("c", "2025-05-01T05:00:00Z", "3.0", 480),
                  _event("a", "2025-05-01T01:00:00Z", "1.0", 481)], QUAKE_EVENTS, feed)
    marts.stream_day_marts(spark, feed, wh, ckpt)
    marts.stream_day_marts(spark, feed, wh, ckpt)
    counts = {r["date"]: r["count"] for r in wh.read("quake_day_counts").collect()}
    avgs = {r["date"]: r["avg"] for r in wh.read("quake_day_avgs").collect()}
    assert counts == {dt.date(2025, 5, 1): 3, dt.date(2025, 5, 2): 1}
    assert avgs[dt.date(2025, 5, 1)] == 5.0 / 3 and avgs[dt.date(2025, 5, 2)] is None


def test_load_stream_neither_skips_nor_repeats_partitions(spark, tmp_path):
    lake, ckpt = str(tmp_path / "lake"), str(tmp_path / "ckpt")
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def month(start, page):
        return [("en", page, start, dt.datetime.combine(start + dt.timedelta(days=i), dt.time()),
                 1, 1, 1, 3) for i in range(3)]

    _feed(spark, month(dt.date(2020, 1, 1), "A"), RAW_VIEWS, lake, ["project", "window_start"])
    load.stream_load(spark, lake, wh, ckpt)
    _feed(spark, month(dt.date(2020, 2, 1), "A") + month(dt.date(2020, 2, 1), "B"), RAW_VIEWS, lake,
          ["project", "window_start"])
    load.stream_load(spark, lake, wh, ckpt)
    load.stream_load(spark, lake, wh, ckpt)
    facts = load.loaded_facts(spark, wh)
    assert facts.count() == 9
    ids = facts.groupBy("page").agg(F.count_distinct("page_id").alias("n")).collect()
    assert sorted((r["page"], r["n"]) for r in ids) == [("A", 1), ("B", 1)]
    assert wh.read("wiki_pages").count() == 2
