"""The warehouse store: one Parquet folder per table under a root folder.

Tables are plain Parquet folders, laid out as ``schemas.LAYOUTS`` and
``schemas.SORTS`` say, so any Spark job can read them.  Writes use only
Spark's own commit protocol:

* ``append`` adds files to a table;
* ``replace_rows`` deletes the rows of given keys and inserts new ones,
  rewriting only the partitions (months) involved through dynamic partition
  overwrite - how a refresh replaces days of a mart, or a load replaces pages
  of a month, without touching the rest;
* ``replace_partitions`` rewrites the partitions present in its input;
* ``overwrite`` rewrites a whole table.  Its input usually reads the same
  table, so it is first written once under the cluster's shared checkpoint
  folder and the table is rewritten from that copy.  A partitioned table keeps
  its old rows until the new ones are complete; the small unpartitioned ones
  can be restored from the copy.

A warehouse may be given a ``seed`` folder of source tables: a table not yet
written under ``root`` is read from the seed, and the first partial write
imports the seed rows once, leaving the seed itself untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.errors import AnalysisException

from viewhouse.schemas import LAYOUTS, SORTS, TABLES
from viewhouse.session import materialize
from viewhouse.sources.tables import read_table


def _missing(error: AnalysisException) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


class Warehouse:
    """A root folder of Parquet tables with the library's layouts."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading -----------------------------------------------------------
    def _stored_schema(self, name: str) -> StructType:
        schema = TABLES[name]
        extra = [StructField(col, DateType(), True)
                 for col in LAYOUTS.get(name, {}) if col not in schema.names]
        return StructType(list(schema.fields) + extra)

    def _read_stored(self, name: str, layout: bool = False) -> DataFrame | None:
        path = self.path(name)
        try:
            df = (self.spark.read.schema(self._stored_schema(name))
                  .option("basePath", path).parquet(path))
        except AnalysisException as error:
            if _missing(error):
                return None
            raise
        return df if layout else df.select(*TABLES[name].names)

    def has(self, name: str) -> bool:
        """True when the table has been written under this warehouse's root."""
        return self._read_stored(name) is not None

    def _read_seed(self, name: str) -> DataFrame | None:
        if self.seed is None:
            return None
        try:
            return read_table(self.spark, self.seed, name)
        except AnalysisException as error:
            if _missing(error):
                return None
            raise

    def read(self, name: str, required: bool = False) -> DataFrame:
        """The current contents of ``name`` (stored copy, else the seed table).

        A table in neither place is empty, or an error if it is ``required``.
        """
        df = self._read_stored(name)
        if df is None:
            df = self._read_seed(name)
        if df is None:
            if required:
                raise FileNotFoundError(f"table {name} is not in the warehouse {self.root}")
            df = self.spark.createDataFrame([], TABLES[name])
        return df

    # -- writing -----------------------------------------------------------
    def _laid_out(self, name: str, df: DataFrame) -> DataFrame:
        schema = TABLES[name]
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        for col, expr in LAYOUTS.get(name, {}).items():
            if col not in schema.names:
                df = df.withColumn(col, F.expr(expr))
        return df

    def _sorted(self, name: str, df: DataFrame) -> DataFrame:
        """Rows grouped by partition, then in the table's sort order, within each task.

        Rows of a partition come together first, in tasks of even size, so that a
        sort's memory doesn't grow with the table and a partition has few files.
        Each task then writes one partition after another (one open file at a
        time) and files carry tight min/max statistics for row-group skipping.
        """
        parts = self._partitions(name)
        order = parts + SORTS.get(name, [])
        if parts:
            df = df.hint("rebalance", *parts)
        return df.sortWithinPartitions(*order) if order else df

    def _partitions(self, name: str) -> list[str]:
        return list(LAYOUTS.get(name, {}))

    def _import_seed(self, name: str) -> None:
        if self.seed is None or self.has(name):
            return
        seed_rows = self._read_seed(name)
        if seed_rows is None:
            return
        (self._sorted(name, self._laid_out(name, seed_rows)).write.mode("overwrite")
         .partitionBy(*self._partitions(name)).parquet(self.path(name)))

    def create_tables(self, *names: str) -> list[str]:
        """Create the named tables (default: all) empty and typed, if missing.

        Returns the names created.  Tables with a seed are imported instead.
        """
        created = []
        for name in names or tuple(TABLES):
            if self.has(name):
                continue
            if self._read_seed(name) is not None:
                self._import_seed(name)
            else:
                empty = self.spark.createDataFrame([], TABLES[name])
                (self._laid_out(name, empty).write.mode("overwrite")
                 .partitionBy(*self._partitions(name)).parquet(self.path(name)))
            created.append(name)
        return created

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table (creating it, seed rows first, when missing)."""
        self._import_seed(name)
        (self._sorted(name, self._laid_out(name, df)).write.mode("append")
         .partitionBy(*self._partitions(name)).parquet(self.path(name)))

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Rewrite exactly the partitions that ``df`` has rows for."""
        if not self._partitions(name):
            raise ValueError(f"table {name} is not partitioned")
        self._import_seed(name)
        (self._sorted(name, self._laid_out(name, df)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self._partitions(name)).parquet(self.path(name)))

    def replace_rows(self, name: str, rows: DataFrame, keys: list[str],
                     deleted: DataFrame | None = None) -> None:
        """Delete the rows whose key occurs in ``rows`` (or ``deleted``), then insert ``rows``.

        ``rows`` is computed once.  Only partitions that receive new rows are
        rewritten; a filter on their literal values prunes every other
        partition at the scan.  Key and partition columns compare NULL-safely.
        Running it twice with the same ``rows`` leaves the table as after the
        first run, and a partition left with no rows is emptied.
        """
        parts = self._partitions(name)
        if not parts:
            self._replace_unpartitioned(name, rows, keys, deleted)
            return
        self._import_seed(name)
        stored = self._read_stored(name, layout=True)
        fresh = materialize(self._laid_out(name, rows), f"rows-{name}")
        if stored is None:
            self.append(name, fresh)
            return
        replaced = fresh.select(*keys)
        touched = fresh.select(*parts)
        everywhere = False
        if deleted is not None:
            replaced = replaced.unionByName(deleted.select(*keys))
            everywhere = not all(p in deleted.columns for p in parts)
            if not everywhere:
                touched = touched.unionByName(deleted.select(*parts))
        if everywhere:
            touched = stored.select(*parts)
        touched = [tuple(row) for row in touched.distinct().collect()]  # a few months
        old = stored.where(self._in_partitions(parts, touched))
        replaced = replaced.distinct()
        kept = old.join(replaced, [old[k].eqNullSafe(replaced[k]) for k in keys], "left_anti")
        self._swap_partitions(name, kept.unionByName(fresh), touched)

    @staticmethod
    def _in_partitions(parts: list[str], values: list[tuple]) -> Column:
        """A filter on literal partition values, NULL among them, that prunes the scan."""
        found = F.lit(False)
        for value in values:
            same = F.lit(True)
            for part, own in zip(parts, value):
                same = same & (F.col(part).isNull() if own is None else F.col(part) == F.lit(own))
            found = found | same
        return found

    def _swap_partitions(self, name: str, rows: DataFrame, touched: list[tuple]) -> None:
        """Put ``rows`` in place of the touched partitions.

        The new files are complete before Spark's commit puts them in place, so a
        failed write keeps the old rows.  Partitions that get no row any more are
        then emptied.
        """
        parts = self._partitions(name)
        rows = materialize(rows, f"swap-{name}")
        (self._sorted(name, rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.path(name)))
        filled = {tuple(row) for row in rows.select(*parts).distinct().collect()}
        nothing = rows.drop(*parts).limit(0)
        for value in touched:
            if value not in filled:
                folder = "/".join(f"{part}={'__HIVE_DEFAULT_PARTITION__' if own is None else own}"
                                  for part, own in zip(parts, value))
                nothing.write.mode("overwrite").parquet(f"{self.path(name)}/{folder}")

    def _replace_unpartitioned(self, name: str, rows: DataFrame, keys: list[str],
                               deleted: DataFrame | None) -> None:
        current = self.read(name)
        replaced = rows.select(*keys)
        if deleted is not None:
            replaced = replaced.unionByName(deleted.select(*keys))
        replaced = replaced.distinct()
        kept = current.join(replaced, [current[k].eqNullSafe(replaced[k]) for k in keys], "left_anti")
        self.overwrite(name, kept.unionByName(rows.select(*current.columns)))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a whole table; safe when ``df`` reads the table itself."""
        parts = self._partitions(name)
        stored = self._read_stored(name, layout=True)
        if parts and stored is not None:
            touched = [tuple(row) for row in stored.select(*parts).distinct().collect()]
            self._swap_partitions(name, self._laid_out(name, df), touched)
            return
        stable = materialize(self._laid_out(name, df), f"rewrite-{name}")
        (self._sorted(name, stable).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*parts).parquet(self.path(name)))
