"""Column functions against independent Python computations."""

import datetime as dt
import urllib.parse

import pytest
from pyspark.sql import functions as F

from viewhouse.functions.calendar import last_finished_month, period_start
from viewhouse.functions.events import written_date
from viewhouse.functions.names import canonical_title, percent_encode

TITLES = ["Coca-Cola", "O'Brien", "AC/DC", "007", "a b*c~d+e", "Ünïcödé_(été)", "東京都",
          "100%_pure", "emoji_😀", "tab\there", "semi;colon&amp=eq?q#h"]


def test_percent_encode_matches_rfc3986_unreserved(spark):
    df = spark.createDataFrame([(t,) for t in TITLES], "t string")
    got = {r["t"]: r["e"] for r in df.select("t", percent_encode(F.col("t")).alias("e")).collect()}
    assert got == {t: urllib.parse.quote(t, safe="-_.~") for t in TITLES}


def test_canonical_title(spark):
    raw = ["  Page one  ", "\tTabbed\t", "Already_fine", "Two  spaces", "Ünï cödé"]
    df = spark.createDataFrame([(t,) for t in raw], "t string")
    got = [r[0] for r in df.select(canonical_title(F.col("t"))).collect()]
    assert got == ["Page_one", "Tabbed", "Already_fine", "Two__spaces", "Ünï_cödé"]


def _python_start(unit, day):
    y = day.year
    if unit == "decade":
        return dt.date(y - y % 10, 1, 1)
    if unit == "century":
        return dt.date((y - 1) // 100 * 100 + 1, 1, 1)
    return dt.date((y - 1) // 1000 * 1000 + 1, 1, 1)


@pytest.mark.parametrize("unit", ["decade", "century", "millennium"])
def test_long_units(spark, unit):
    # years 1-9 are left out: their decade starts in year 0, which Python dates lack
    days = [dt.date(y, 6, 15) for y in (10, 99, 100, 101, 999, 1000, 1001, 1999, 2000, 2001, 2100,
                                       2101, 2999, 3001)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(period_start(unit, "d")).collect()]
    assert got == [_python_start(unit, d) for d in days]


def test_week_starts_monday_and_short_units(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),)], "d date")
    row = df.select(*[period_start(u, "d").alias(u) for u in
                      ("hour", "day", "week", "month", "quarter", "year")]).first()
    assert tuple(row) == (dt.date(2025, 1, 1), dt.date(2025, 1, 1), dt.date(2024, 12, 30),
                          dt.date(2025, 1, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 1))


def test_written_date_keeps_the_written_day(spark):
    times = ["2025-05-01T23:30:00-05:00", "2025-05-01T00:00:00.000Z", "2025-02-30T00:00:00Z",
             "not a time", None]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(written_date(F.col("t"))).collect()]
    assert got == [dt.date(2025, 5, 1), dt.date(2025, 5, 1), None, None, None]


def test_last_finished_month():
    assert last_finished_month("2026-01-05") == dt.date(2025, 12, 1)
    assert last_finished_month("2026-01-01") == dt.date(2025, 12, 1)
    assert last_finished_month("2020-04-15") == dt.date(2020, 3, 1)


def test_report_bounds_accept_dotted_dates():
    from viewhouse.functions.calendar import to_date_value

    assert to_date_value("01.01.2020", "%d.%m.%Y") == dt.date(2020, 1, 1)
    assert to_date_value("2026-01-01") == dt.date(2026, 1, 1)


def test_new_warehouse_has_every_table_empty_and_typed(spark, tmp_path):
    from viewhouse.schemas import TABLES
    from viewhouse.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert sorted(wh.create_tables()) == sorted(TABLES)
    for name, schema in TABLES.items():
        df = wh.read(name)
        assert df.count() == 0 and df.schema == schema
    assert wh.create_tables() == []
