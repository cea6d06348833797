"""Competition rank within groups that may be too large for one task.

``rank().over(Window.partitionBy(group))`` sorts each group in a single task,
so one group holding a third of all rows stalls the job.  Here each row gets
a value bucket from quantile bounds sampled once over the whole column: a
bucket is a pure function of the value, buckets follow the sort order, and
equal values - so all ties - share a bucket.  Rows are ranked inside each
(group, bucket), and the global rank adds the rows of the same group in
earlier buckets.  Both the window and the bucket-size table only ever hold
one bucket of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Most value buckets used; bounds are sampled once and looked up by binary
# search, so the width stays cheap however wide the shuffle is.
MAX_BUCKETS = 4096


def bucket_count(df: DataFrame) -> int:
    """Buckets to spread a column over: the shuffle width, capped."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(width, MAX_BUCKETS))


def with_value_bucket(df: DataFrame, value_col: str, bucket_col: str, buckets: int,
                      descending: bool = False) -> DataFrame:
    """Add ``bucket_col``: the value's bucket in sort order, NULLs after every value.

    Bounds are approximate quantiles of the whole column (one pass, a list
    of at most ``buckets`` numbers); each row finds its bucket by binary
    search (Spark ML's Bucketizer).  The bucket is a pure function of the
    value, buckets follow the sort order and equal values share a bucket.
    """
    from pyspark.ml.feature import Bucketizer

    fractions = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(value_col, fractions, 0.001))) if fractions else []
    splits = [float("-inf")] + [b for b in bounds if b not in (float("-inf"), float("inf"))] + [float("inf")]
    last = len(splits) - 2
    source = f"{bucket_col}_value"
    placed = Bucketizer(splits=splits, inputCol=source, outputCol=bucket_col, handleInvalid="keep") \
        .transform(df.withColumn(source, F.col(value_col).cast("double")))
    index = F.col(bucket_col).cast("int")
    ordered = (F.lit(last) - index) if descending else index
    return placed.withColumn(
        bucket_col, F.when(F.col(value_col).isNull(), F.lit(last + 1)).otherwise(ordered)).drop(source)


def competition_rank(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "rank",
                     descending: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + rows of the group ordered strictly before, NULL values last."""
    value = F.col(value_col)
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    buckets = buckets or bucket_count(df)
    keyed = with_value_bucket(df, value_col, "_bucket", buckets, descending)
    local = keyed.withColumn(
        "_local", F.rank().over(Window.partitionBy(*group_cols, "_bucket").orderBy(order)))
    sizes = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, "_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    keys = [*group_cols, "_bucket"]
    joined = local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in keys])
    return joined.select(*[local[c] for c in df.columns],
                         (F.col("_offset") + F.col("_local")).cast("long").alias(rank_col))
