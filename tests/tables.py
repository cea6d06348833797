"""Small hand-built tables written as a source folder for the jobs."""

from __future__ import annotations

import datetime as dt
import os

from viewhouse.schemas import TABLES


def write_tables(spark, root: str, **rows) -> str:
    """Write each ``name=[tuples]`` as ``root/name.parquet`` with its declared schema."""
    os.makedirs(root, exist_ok=True)
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def days_from(start: dt.date, values):
    """(date, value) for consecutive days from ``start``."""
    return [(start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
