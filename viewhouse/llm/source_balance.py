"""Mix sources to target sizes by entropy balancing.

Documents get rates as close to one copy each, in relative entropy, as the
target number of words of their source allows.  The solution tilts rates
exponentially in document size, ``rate = cap / (1 + (cap - 1) * exp(-tilt * size))``,
and Newton's method finds the tilts from the convex dual.  Rates are then
rounded to whole copies so that each source stays on target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewhouse.llm.textblocks import Texts, map_texts
from viewhouse.session import materialize

BINS = 4096


def word_sizes(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``size``, the number of words (runs without ASCII white space; 0 for null)."""

    def count(texts: Texts) -> dict[str, object]:
        return {"size": texts.words().counts().astype(np.int64)}

    return map_texts(docs, text, keep, "size long", count)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """Targets of every source: ``source, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn.  Together
    they get ``share`` times all words, but each at most ``cap`` times its own;
    what a capped source leaves is shared again by weight until none is above.
    A source without words has target 0.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = materialize(per, "sources")
    # Sources in order without one task for all: ranks within ranges of sorted names
    named = per.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
    named = materialize(named.withColumn("place", F.monotonically_increasing_id())
                        .withColumn("part", F.shiftright("place", 33)), "ordered")
    starts = named.groupBy("part").count().withColumn(
        "before", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    number = F.col("before") + F.col("place") - F.shiftleft(F.col("part"), 33)
    choice = F.array(*[F.lit(w) for w in weights])
    named = named.join(starts.select("part", "before"), "part").select(
        "source", "source_size", F.element_at(choice, (number % len(weights) + 1).cast("int")).cast("double").alias("weight"))
    named = materialize(named, "weights")
    # A source is full when level * weight >= cap * size; raise the level until no more become full
    full, n_full, level = F.lit(False), -1, 0.0
    while True:
        sums = named.agg(F.sum("source_size").alias("all"),
                         F.sum(F.when(full, cap * F.col("source_size")).otherwise(0.0)).alias("fixed"),
                         F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).alias("weights"),
                         F.count(F.when(full, 1)).alias("n")).first()
        if sums["n"] == n_full or not sums["weights"]:
            break
        n_full, level = sums["n"], (share * sums["all"] - sums["fixed"]) / sums["weights"]
        full = level * F.col("weight") >= cap * F.col("source_size")
    return named.select("source", "source_size", F.least(level * F.col("weight"), cap * F.col("source_size")).alias("target"))


def _tilts(sizes: np.ndarray, counts: np.ndarray, target: float, cap: float) -> tuple[float, float]:
    """Start and tilt (per word) of one source's rates, from its histogram of sizes."""
    total = float((sizes * counts).sum())
    if target <= 0 or total <= 0:
        return -np.inf, 0.0
    if target >= cap * total * (1 - 1e-9):
        return np.inf, 0.0
    start = -np.log(cap - 1)  # without a tilt, one copy each
    scale = float(sizes.max())
    x, tilt = sizes / scale, 0.0

    def words(t: float) -> tuple[float, float]:
        rate = cap / (1 + np.exp(-np.clip(start + t * x, -500, 500)))
        return float((counts * sizes * rate).sum()), float((counts * sizes * x * rate * (1 - rate / cap)).sum())

    low, high = -1.0, 1.0
    while words(low)[0] > target and low > -1e9:
        low *= 2
    while words(high)[0] < target and high < 1e9:
        high *= 2
    for _ in range(60):
        value, slope = words(tilt)
        if abs(value - target) <= 1e-9 * target:
            break
        low, high = (tilt, high) if value < target else (low, tilt)
        step = tilt - (value - target) / slope if slope > 0 else np.inf
        tilt = step if low < step < high else (low + high) / 2
    return start, tilt / scale


def document_rates(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Add ``source_size``, ``target`` and ``rate`` to every document.

    The dual separates by source, and its sums depend on documents only through
    how many have each size.  Newton's method therefore runs for all sources in
    parallel on that histogram, which has at most as many rows as the longest
    document has words.
    """
    histogram = _with(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), targets)

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        start, tilt = _tilts(rows["size"].to_numpy(float), rows["n"].to_numpy(float), first["target"], cap)
        return pd.DataFrame({"source": [first["source"]], "source_size": [first["source_size"]],
                             "target": [first["target"]], "start": [start], "tilt": [tilt]})

    tilts = materialize(histogram.groupBy("source").applyInPandas(
        solve, "source string, source_size long, target double, start double, tilt double"), "tilts")
    joined = _with(sizes, tilts)
    exponent = F.greatest(F.least(F.col("start") + F.col("tilt") * F.col("size"), F.lit(500.0)), F.lit(-500.0))
    return joined.withColumn("rate", F.lit(cap) / (1 + F.exp(-exponent))).drop("start", "tilt")


def whole_copies(rated: DataFrame, id: str) -> DataFrame:
    """Add ``copies``: each rate rounded down or up so that every source meets its target.

    Documents are lined up by a hash of their id less the fraction of their rate,
    so likelier ones come first, and are rounded up until the target is reached.
    Two passes of running sums over bins find that point; only the documents of
    one bin per source are ever sorted.
    """
    spread = (F.xxhash64(id, F.lit(17)).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52))
    lined = rated.withColumn("base", F.floor("rate")).withColumn("at", (spread - (F.col("rate") - F.col("base")) + 1) / 2)
    need = lined.groupBy("source").agg((F.first("target") - F.sum(F.col("base") * F.col("size"))).alias("need"))
    undecided = lined.where(F.col("rate") > F.col("base"))
    edge = need.withColumn("low", F.lit(0.0)).withColumn("width", F.lit(1.0))
    for _ in range(2):
        edge = materialize(_finer(undecided, edge), "edges")
    inside = _with(undecided, edge).where((F.col("at") >= F.col("low")) & (F.col("at") < F.col("low") + F.col("width")))
    before = Window.partitionBy("source").orderBy("at", id).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("sum", F.sum("size").over(before))
    last = inside.where(F.col("sum") - F.col("size") / 2 <= F.col("need")).groupBy("source").agg(F.max("at").alias("last"))
    stop = materialize(_with(edge.select("source", "low"), last, "left"), "stops")
    up = ((F.col("at") < F.col("low")) | F.coalesce(F.col("at") <= F.col("last"), F.lit(False))) & (F.col("rate") > F.col("base"))
    return _with(lined, stop, "left").withColumn(
        "copies", (F.col("base") + F.coalesce(up, F.lit(False)).cast("long")).cast("long")).drop("base", "at", "low", "last")


def _with(docs: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` with the columns kept per source; a null source is a source like any other."""
    other = per_source.withColumnRenamed("source", "of")
    return docs.join(other, F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def _finer(lined: DataFrame, edge: DataFrame) -> DataFrame:
    """The bin, 4096 times narrower, in which the running size reaches what is needed."""
    bin_of: Column = F.floor((F.col("at") - F.col("low")) / F.col("width") * BINS)
    bins = _with(lined, edge).withColumn("bin", bin_of).where(F.col("bin").between(0, BINS - 1)).groupBy("source", "bin").agg(
        F.sum("size").alias("size"), F.first("need").alias("need"), F.first("low").alias("low"), F.first("width").alias("width"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    width = F.col("width") / BINS
    reached = bins.where((F.col("before") <= F.col("need")) | (F.col("before") == 0)).groupBy("source").agg(
        F.max_by(F.struct((F.col("need") - F.col("before")).alias("need"),
                          (F.col("low") + F.col("bin") * width).alias("low"), width.alias("width")), "bin").alias("e"))
    return reached.select("source", "e.*")


def mixture(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
            weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id`` (under its own name), ``size`` in words,
    ``source_size``, ``target`` of its source and ``copies`` (0 to ``cap``).  Equal ids
    are rounded alike.  Running it again gives the same copies.
    """
    sizes = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"))
    sizes = materialize(word_sizes(sizes, ["id", "source"]), "sizes")
    rated = document_rates(sizes, source_targets(sizes, weights, share, cap), cap)
    copied = whole_copies(materialize(rated, "rates"), "id")
    return copied.select(F.col("id").alias(id), "size", "source_size", "target", "copies")
