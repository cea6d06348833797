"""Lake partitions loaded into facts as they arrive.

Each micro-batch creates the projects and pages it names (get-or-create, so
a replayed batch creates nothing twice) and writes its fact rows to its own
batch folder with an overwrite, so a replayed batch replaces its own output
instead of appending it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewhouse.schemas import LOADED_FACTS, RAW_VIEWS
from viewhouse.sources.warehouse import Warehouse
from viewhouse.streaming.runner import file_stream, run_batches

COUNTS = ["desktop_views", "mobile_web_views", "mobile_app_views", "all_access_views"]


def loaded_facts_path(warehouse: Warehouse) -> str:
    return warehouse.path("streamed_facts")


def stream_load(spark: SparkSession, lake_folder: str, warehouse: Warehouse, checkpoint: str,
                files_per_batch: int | None = None, until_caught_up: bool = True):
    """Load each arriving lake partition into facts under its page id."""
    from viewhouse.plans.loads import ensure_pages, lake_ids

    def write(batch: DataFrame, batch_id: int) -> None:
        ensure_pages(warehouse, batch.select(F.col("project").alias("project_name"),
                                            F.col("page").alias("page_name")).distinct())
        facts = batch.join(lake_ids(warehouse), ["project", "page"]).select(
            "project", "page", "window_start", F.col("timestamp").cast("date").alias("view_date"),
            "page_id", *COUNTS)
        facts.write.mode("overwrite").parquet(f"{loaded_facts_path(warehouse)}/batch_id={batch_id}")

    lake = file_stream(spark, lake_folder, RAW_VIEWS, files_per_batch)
    return run_batches(lake, write, checkpoint, until_caught_up=until_caught_up)


def loaded_facts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every fact row the stream has loaded so far (all batch folders)."""
    return (spark.read.schema(LOADED_FACTS).parquet(loaded_facts_path(warehouse))
            .select(*LOADED_FACTS.names))
