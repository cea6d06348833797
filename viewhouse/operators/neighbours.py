"""Pages whose weekly traffic moves alike: every pair of a project, none of them stored.

Pages are dealt into blocks.  A task takes two blocks of a project, multiplies their
matrices of ranks and keeps the best few neighbours of each page, so a project of any
size spreads over many tasks and only the best leave them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048  # pages of a block; a task holds a square of numbers of this width


def weekly_totals(page_views: DataFrame, first: dt.date, weeks: int) -> DataFrame:
    """``page_id, totals``: views of each of the ``weeks`` from Monday ``first`` on, for pages that have all.

    A page's views of a day are the largest among its rows of that day.
    """
    facts = page_views.where(F.col("view_date").between(F.lit(first), F.lit(first + dt.timedelta(days=7 * weeks - 1))))
    daily = facts.groupBy("page_id", "view_date").agg(F.max("all_access_views").alias("views"))
    weekly = daily.where("views is not null and page_id is not null").groupBy(
        "page_id", F.trunc("view_date", "week").alias("week")).agg(F.sum("views").alias("total"))
    rows = weekly.groupBy("page_id").agg(F.array_sort(F.collect_list(F.struct("week", "total"))).alias("rows"))
    return rows.where(F.size("rows") == weeks).select("page_id", F.col("rows.total").alias("totals"))


def _ranks(totals: np.ndarray) -> np.ndarray:
    """Ascending ranks within each row; ties share the lowest."""
    order = np.sort(totals, axis=1)
    return np.stack([np.searchsorted(known, row) for known, row in zip(order, totals)]).astype(np.float64) + 1


def _closest(similarity: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's highest values after rounding, the first column winning ties."""
    rounded = np.where(np.isnan(similarity), -2_000_000, np.round(similarity * 1e6)).astype(np.int64)
    keys = -rounded * similarity.shape[1] + np.arange(similarity.shape[1])
    count = min(count, similarity.shape[1])
    columns = np.argpartition(keys, count - 1, axis=1)[:, :count]
    rows, columns = np.repeat(np.arange(len(keys)), count), columns.ravel()
    real = ~np.isnan(similarity[rows, columns])
    return rows[real], columns[real]


def most_similar_pages(totals: DataFrame, wiki_pages: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` pages of the same project whose ranked totals correlate best with a page's own.

    Pages with equal totals in all weeks take no part.  Similarities compare after
    rounding to six decimals; ties go to the smaller page id.
    """
    pages = wiki_pages.where("project_id is not null").select("page_id", "project_id").distinct()
    rows = totals.where(F.array_min("totals") < F.array_max("totals")).join(pages, "page_id")
    blocks = rows.groupBy("project_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "project_id").withColumn("block", F.pmod(F.xxhash64("page_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = dealt.select("project_id", "block", other, "page_id", "totals").select(
        "project_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
        "page_id", "totals")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("page_id")
        ids, block = rows["page_id"].to_numpy(), rows["block"].to_numpy()
        ranks = _ranks(rows["totals"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        weeks, sums = ranks.shape[1], ranks.sum(axis=1)
        spread = weeks * (ranks**2).sum(axis=1) - sums**2
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        found = []
        for own, others in {(low, high), (high, low)}:
            a, b = np.flatnonzero(block == own), np.flatnonzero(block == others)
            if not len(a) or not len(b):
                continue
            # whole numbers up to the division, so both directions give the same
            similarity = (weeks * (ranks[a] @ ranks[b].T) - np.outer(sums[a], sums[b])) / np.sqrt(np.outer(spread[a], spread[b]))
            similarity[a[:, None] == b] = np.nan
            row, column = _closest(similarity, count)
            found.append((ids[a[row]], ids[b[column]], similarity[row, column]))
        return pa.table([np.concatenate(x) for x in zip(*found)] if found else [[], [], []],
                        schema=pa.schema([("page_id", pa.int64()), ("neighbour_id", pa.int64()), ("similarity", pa.float64())]))

    best = paired.groupBy("project_id", "low", "high").applyInArrow(compare, "page_id long, neighbour_id long, similarity double")
    place = F.row_number().over(Window.partitionBy("page_id").orderBy(F.round("similarity", 6).desc(), "neighbour_id"))
    return best.withColumn("place", place).where(F.col("place") <= count).select("page_id", "place", "neighbour_id", "similarity")
