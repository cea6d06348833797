"""Starting a stream over a folder of Parquet files and running it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append", until_caught_up: bool = True,
                name: str | None = None):
    """Run ``handle(batch, batch_id)`` for each micro-batch of ``stream``.

    With ``until_caught_up`` the stream processes everything present when it
    starts and then stops (a scheduled catch-up run); otherwise it keeps
    running and the caller owns the returned query.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()
