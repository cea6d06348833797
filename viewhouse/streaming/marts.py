"""The daily event marts maintained from the event feed as a stream.

The running count and mean per written date are Spark streaming state, one
small row per calendar day, so late events of any age still land on their
day.  Each micro-batch hands over the days it changed, with their new
totals, and those dates are replaced in both marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.functions.events import magnitude, written_date
from viewhouse.schemas import QUAKE_EVENTS
from viewhouse.sources.warehouse import Warehouse
from viewhouse.streaming.runner import file_stream, run_batches
from viewhouse.session import materialize


def daily_state(events: DataFrame) -> DataFrame:
    """Streaming aggregate: count and mean magnitude per written date."""
    dated = events.withColumn("date", written_date(F.col("time"))).where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(F.count(F.lit(1)).alias("count"),
                                     F.avg(magnitude(F.col("mag"))).alias("avg"))


def stream_day_marts(spark: SparkSession, events_folder: str, warehouse: Warehouse,
                     checkpoint: str, files_per_batch: int | None = None,
                     until_caught_up: bool = True):
    """Keep ``quake_day_counts`` and ``quake_day_avgs`` current from arriving events."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.transform(materialize)
        warehouse.replace_rows("quake_day_counts", changed.select("date", "count"), ["date"])
        warehouse.replace_rows("quake_day_avgs", changed.select("date", "avg"), ["date"])

    events = file_stream(spark, events_folder, QUAKE_EVENTS, files_per_batch)
    return run_batches(daily_state(events), write, checkpoint, output_mode="update",
                       until_caught_up=until_caught_up, name=None)
