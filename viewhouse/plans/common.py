"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewhouse.session import configure, scratch_path
from viewhouse.sources.tables import read_tables
from viewhouse.sources.warehouse import Warehouse


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on."""
    return configure(spark)


def warehouse_for(spark: SparkSession, root: str, warehouse: Warehouse | None) -> Warehouse:
    """The given warehouse, or a fresh scratch one seeded from ``root``."""
    if warehouse is not None:
        return warehouse
    return Warehouse(spark, scratch_path(spark, "warehouse"), seed=root)


def tables_of(spark: SparkSession, root: str, warehouse: Warehouse | None, *names: str) -> list[DataFrame]:
    """The named tables as the warehouse holds them now, or the source tables without one.

    A warehouse table that neither loads nor the seed have filled is an error,
    so a mistyped path never reads as an empty report.
    """
    if warehouse is None:
        return read_tables(spark, root, *names)
    return [warehouse.read(name, required=True) for name in names]
