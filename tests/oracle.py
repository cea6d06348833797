"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("wiki_projects", "wiki_pages", "page_views", "raw_views", "api_responses",
          "load_log", "ingest_quarantine", "watchlist", "quake_events", "quake_day_counts", "quake_day_avgs")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def canonical(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return canonical(value.item(), places)
    if isinstance(value, (int, bool, str)):
        return value
    return str(value)


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def canonical_rows(rows, places: int = 6):
    out = [tuple(canonical(v, places) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(spark_df, root: str, sql: str, places: int = 6):
    """Spark's rows equal DuckDB's rows, compared as a multiset with rounding."""
    columns, expected = duck_rows(root, sql)
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    got = canonical_rows(spark_rows(spark_df), places)
    want = canonical_rows(expected, places)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}")
