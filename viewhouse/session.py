"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: instants are UTC, ANSI arithmetic raises on
# overflow, and adaptive execution re-plans joins and skewed partitions from
# runtime statistics.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings the operators depend on (time zone above all)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = "local[*]", app_name: str = "viewhouse",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` is only applied when the cluster does not name one
    already; on a cluster it must be a shared folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Materialized intermediates and scratch warehouses live there, so that a lost
    executor never takes intermediate results with it.  Only a local session
    (one machine, so any folder is shared) gets a new temporary folder when
    none is set; a cluster session without one is an error.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory and required and _is_local(spark):
            directory = tempfile.mkdtemp(prefix="viewhouse-checkpoints-")
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return directory


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder name under the shared folder (not created here)."""
    return f"{shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into Parquet under the shared folder and read it back.

    This cuts lineage like a reliable checkpoint - later steps and retried
    tasks read the written files, never recompute the plan - but computes
    the plan only once, where an eager checkpoint runs it a second time to
    write its files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
