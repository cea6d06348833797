"""Helpers for sizes: broadcasts bounded in advance, and tasks that stay small however large a table is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound used when no session threshold applies.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rows of a table that a task holds at once where nearly every row is a group of its own.
ROWS_PER_TASK = 500_000


def dealt(table: DataFrame, *keys: str) -> DataFrame:
    """Deal a stored table's rows by ``keys`` over as many tasks as its size asks for.

    A file of few bytes can hold very many rows, so a task that groups what it
    scans, by keys that hardly repeat, needs memory without a useful bound.
    """
    return table.repartition(1 + table.count() // ROWS_PER_TASK, *keys)


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (0 when broadcasting is off)."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_BROADCAST_BYTES))
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return max(int(text[: -len(suffix)]) * units[suffix], 0)
    return max(int(text), 0) if text.lstrip("-").isdigit() else DEFAULT_BROADCAST_BYTES


def bounded_broadcast(df: DataFrame, max_rows: int | None, row_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast when its proven row bound fits the threshold.

    ``max_rows`` must be a bound known before running anything, such as the
    number of calendar days in a report range.  Without a bound, or beyond
    the threshold, the join is left to the planner and to adaptive execution,
    which measures the real size at run time.
    """
    if max_rows is None:
        return df
    if max_rows * row_bytes <= broadcast_limit(df):
        return F.broadcast(df)
    return df
