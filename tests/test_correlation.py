"""Rank correlation report on hand-computed cases."""

import datetime as dt

import pytest

from viewhouse.functions.calendar import check_unit
from viewhouse.operators import correlation
from viewhouse.schemas import PAGE_VIEWS, WIKI_PAGES, WIKI_PROJECTS

JAN1 = dt.date(2020, 1, 1)


def _tables(spark, series_a, series_b):
    """Two pages of one project; each series is a list of (date, all_access_views)."""
    facts = [(d, 1, None, None, None, v) for d, v in series_a] + \
            [(d, 2, None, None, None, v) for d, v in series_b]
    return (spark.createDataFrame(facts, PAGE_VIEWS),
            spark.createDataFrame([(1, 10, "A"), (2, 10, "B")], WIKI_PAGES),
            spark.createDataFrame([(10, "en.example")], WIKI_PROJECTS))


def _report(spark, a, b, subperiod="day", period="month", start=JAN1, end=dt.date(2020, 12, 31),
            page_2="B"):
    views, pages, projects = _tables(spark, a, b)
    df = correlation.rank_correlation_report(views, pages, projects, "en.example", "A",
                                             "en.example", page_2, start, end, subperiod, period)
    return [(r["period"].date(), None if r[1] is None else round(r[1], 6)) for r in df.collect()]


def _days(values):
    return [(JAN1 + dt.timedelta(days=i), v) for i, v in enumerate(values)]


@pytest.mark.parametrize("a,b,expected", [
    ([1, 2, 3, 4], [10, 20, 40, 80], 1.0),
    ([10, 20, 30], [30, 20, 10], -1.0),
    ([10, 10, 10, 20, 30], [1, 2, 3, 5, 4], 0.811107),
    ([1, 2, None], [1, 2, 3], 1.0),
    ([5, 5, 5], [1, 2, 3], None),
    ([1], [2], None),
], ids=["monotone", "reversed", "ties", "null_total", "constant", "one_day"])
def test_hand_computed(spark, a, b, expected):
    assert _report(spark, _days(a), _days(b)) == [(JAN1, expected)]


def test_repeated_first_day_multiplies(spark):
    a = _days([10, 20, 30]) + [(JAN1, 10)]
    b = _days([30, 20, 10]) + [(JAN1, 30)]
    assert _report(spark, a, b) == [(JAN1, 0.5)]


def test_week_split_by_quarter(spark):
    days = [dt.date(2020, 3, 23), dt.date(2020, 3, 30), dt.date(2020, 4, 1), dt.date(2020, 4, 6)]
    got = _report(spark, list(zip(days, [1, 2, 3, 4])), list(zip(days, [1, 2, 4, 3])),
                  subperiod="week", period="quarter")
    assert got == [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 4, 1), -1.0)]


def test_range_includes_both_ends(spark):
    a, b = _days([1, 2, 3, 4]), _days([1, 2, 3, 4])
    got = _report(spark, a, b, start=JAN1 + dt.timedelta(days=1), end=JAN1 + dt.timedelta(days=2))
    assert got == [(JAN1, 1.0)]


def test_unknown_page_gives_no_rows(spark):
    assert _report(spark, _days([1, 2]), _days([1, 2]), page_2="missing") == []


def test_unknown_unit_raises():
    with pytest.raises(ValueError):
        check_unit("fortnight")
    assert check_unit("Quarter") == "quarter"


def test_many_pairs_matches_single_pair(spark):
    a, b = _days([3, 1, 2, 5, 4]), _days([1, 2, 3, 4, 5])
    views, pages, _ = _tables(spark, a, b)
    many = correlation.rank_correlation_against(views, pages, 1, None, None, "day", "month").collect()
    assert [(r["page_id"], round(r["spearman_correlation"], 6)) for r in many] == [(2, 0.6)]


def test_subperiod_ranks_put_nulls_last(spark):
    views, _, _ = _tables(spark, _days([5, None, 5, 1]), [])
    ranks = correlation.subperiod_ranks(views, "day", "month").orderBy("subperiod").collect()
    assert [r["rank"] for r in ranks] == [2, 4, 2, 1]


def test_distributed_rank_equals_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from viewhouse.operators.ranking import competition_rank

    rows = [("g1" if i % 5 else "g2", None if i % 11 == 0 else (i * 7) % 13) for i in range(400)]
    rows += [(None, 3), (None, 3), (None, None)]
    df = spark.createDataFrame(rows, "grp string, total long")
    got = competition_rank(df, ["grp"], "total", descending=True, buckets=7)
    want = df.withColumn("rank", F.rank().over(
        Window.partitionBy("grp").orderBy(F.col("total").desc_nulls_last())).cast("long"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
