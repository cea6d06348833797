"""Daily event marts on hand-built events."""

import datetime as dt

import pytest

from tests.tables import write_tables
from viewhouse.plans import marts
from viewhouse.sources.warehouse import Warehouse

T = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _event(event_id, time, mag, ingested=T):
    return (event_id, time, mag, "ml", None, 0.0, 0.0, 1.0, "xx", "reviewed", ingested, ingested)


EVENTS = [
    _event("a1", "2025-05-01T00:00:00.000Z", "1.5"),
    _event("a2", "2025-05-01T23:59:59.999Z", "2.5"),
    _event("a3", "2025-05-01T12:00:00+00:00", None),
    _event("a4", "2025-05-01T08:00:00-05:00", "-1.0"),
    _event("b1", "2025-05-02T10:00:00.000Z", None),
    _event("c1", None, "3.0"),
]


@pytest.fixture()
def source(spark, tmp_path):
    return write_tables(
        spark, str(tmp_path / "source"), quake_events=EVENTS,
        quake_day_counts=[(dt.date(2025, 5, 3), 7), (dt.date(2025, 5, 1), 99)],
        quake_day_avgs=[(dt.date(2025, 5, 3), 1.25), (dt.date(2025, 5, 1), 9.0)])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or dt.date.min))


def test_rebuild_groups_null_times(spark, source, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=source)
    assert _rows(marts.rebuild_count_mart(spark, source, warehouse=wh)) == [
        (dt.date(2025, 5, 1), 4), (dt.date(2025, 5, 2), 1), (None, 1)]
    assert _rows(marts.rebuild_avg_mart(spark, source, warehouse=wh)) == [
        (dt.date(2025, 5, 1), 1.0), (dt.date(2025, 5, 2), None), (None, 3.0)]


def test_refresh_replaces_only_recomputed_days(spark, source, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=source)
    first, last = dt.date(2025, 5, 1), dt.date(2025, 5, 3)
    expected = [(dt.date(2025, 5, 1), 4), (dt.date(2025, 5, 2), 1), (dt.date(2025, 5, 3), 7)]
    assert _rows(marts.refresh_count_mart(spark, source, first, last, warehouse=wh)) == expected
    assert _rows(marts.refresh_count_mart(spark, source, first, last, warehouse=wh)) == expected
    avgs = _rows(marts.refresh_avg_mart(spark, source, first, last, warehouse=wh))
    assert avgs == [(dt.date(2025, 5, 1), 1.0), (dt.date(2025, 5, 2), None), (dt.date(2025, 5, 3), 1.25)]


def test_late_event_changes_only_its_day(spark, tmp_path):
    late = dt.datetime(2025, 12, 21, tzinfo=dt.timezone.utc)
    source = write_tables(
        spark, str(tmp_path / "source"),
        quake_events=EVENTS + [_event("a5", "2025-05-01T09:00:00.000Z", "6.0", late)],
        quake_day_counts=[(dt.date(2025, 5, 2), 1)], quake_day_avgs=[(dt.date(2025, 5, 2), None)])
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=source)
    stats = _rows(marts.refresh_marts_for_late_events(spark, source, warehouse=wh))
    assert stats == [(dt.date(2025, 5, 1), 5, 2.25)]
    assert _rows(wh.read("quake_day_counts")) == [(dt.date(2025, 5, 1), 5), (dt.date(2025, 5, 2), 1)]
    assert _rows(wh.read("quake_day_avgs")) == [(dt.date(2025, 5, 1), 2.25), (dt.date(2025, 5, 2), None)]


def test_empty_magnitude_raises(spark, tmp_path):
    source = write_tables(spark, str(tmp_path / "source"),
                          quake_events=[_event("x", "2025-05-01T00:00:00Z", "")])
    wh = Warehouse(spark, str(tmp_path / "wh"), seed=source)
    with pytest.raises(Exception):
        marts.rebuild_avg_mart(spark, source, warehouse=wh).collect()


def test_invalid_rows_by_first_rule(spark, tmp_path):
    source = write_tables(spark, str(tmp_path / "source"), quake_events=[
        _event("n", None, "x"), _event("t", "2025-02-30T00:00:00Z", "1"),
        _event("m", "2025-05-01T00:00:00Z", "1.2.3"), _event("e", "2025-05-01T00:00:00Z", " "),
        _event("ok", "2025-05-01T00:00:00Z", " -1.5e2 "), _event("tab", "2025-05-01T00:00:00Z", "\t2.5\n")])
    got = dict((r["rule"], r["rows"]) for r in marts.invalid_quake_rows(spark, source).collect())
    assert got == {"null_time": 1, "bad_time": 1, "bad_mag": 2}
