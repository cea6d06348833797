"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected on many random lines.  Two vectors collide on a line when
the second falls into a window centred on the first; close vectors collide on
nearly all lines, others on few.  Pairs that collide often enough - the count is
set from the binomial law so that hardly any close pair is missed - are verified
by their exact cosine.

Vectors are first dealt into cells by the signs of a few projections, in several
tables, so that only vectors of a cell are sorted and compared.  The number of
tables follows from the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.llm.components import components
from viewhouse.llm.textblocks import ragged_positions
from viewhouse.session import materialize

LINES = 32
RECALL = 0.999
CELL_ROWS = 1500  # about this many vectors share a cell of a table
BLOCK_ROWS = 4000  # larger cells are compared in blocks, each pair of blocks in a task of its own
PAIRS_AT_ONCE = 200_000


def window_and_count(cosine: float) -> tuple[float, int]:
    """Half width of the window, and the collisions that all but ``1 - RECALL`` of close pairs reach."""
    width = 2 * sqrt(2 - 2 * cosine)  # two standard deviations of a close pair's difference
    hit = erf(2 / sqrt(2))
    missed, count = 0.0, 0
    while True:
        missed += comb(LINES, count) * hit**count * (1 - hit) ** (LINES - count)
        if missed > 1 - RECALL:
            return width, count
        count += 1


def tables_and_bits(n: int, cosine: float) -> tuple[int, int]:
    """Tables, and signs per table, for ``n`` vectors."""
    bits = max(0, ceil(log2(max(n, 1) / CELL_ROWS)))
    together = (1 - acos(cosine) / pi) ** bits * erf(2 / sqrt(2))
    return max(1, ceil(log(1 - RECALL) / log(1 - together))), bits


@lru_cache(8)
def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))


def _unit(vectors: list[bytes]) -> np.ndarray:
    values = np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # no overflow in the squares
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _cells(unit: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """Cell of every vector in every table."""
    signs = unit @ _directions(unit.shape[1], tables * bits, 1) > 0
    return signs.reshape(len(unit), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v``, the components as doubles, of vectors that have a direction."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
            ends = np.cumsum(sizes)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            bad = np.bincount(rows[~np.isfinite(flat)], minlength=len(sizes)) > 0
            some = np.bincount(rows[flat != 0], minlength=len(sizes)) > 0
            good = np.flatnonzero(some & ~bad)
            flat = flat + 0.0  # one form of zero
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(good)),
                 pa.array([flat[ends[i] - sizes[i] : ends[i]].tobytes() for i in good], pa.binary())], ["id", "v"])

    return vectors.mapInArrow(pack, "id long, v binary")


def _links_between(unit: np.ndarray, table: int, side: np.ndarray, cosine: float, tables: int, bits: int) -> np.ndarray:
    """Pairs of close rows, 2 x n; each pair only in the first table that brings it together.

    ``side``: rows of both values are compared across only, unless all are equal.
    """
    width, least = window_and_count(cosine)
    lines = unit @ _directions(unit.shape[1], LINES, 2)
    sorts = unit @ _directions(unit.shape[1], tables, 3)
    cells = _cells(unit, tables, bits)
    order = np.argsort(sorts[:, table], kind="stable")
    value = sorts[order, table]
    starts = np.arange(len(order)) + 1
    spans = np.searchsorted(value, value + width, "right") - starts
    across = side.min() != side.max()
    steps, at, found = np.cumsum(spans), 0, [np.zeros((2, 0), np.int64)]
    lines = lines.astype(np.float32)
    while at < len(order):
        upto = max(int(np.searchsorted(steps, (steps[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")), at + 1)
        a = order[np.repeat(np.arange(at, upto), spans[at:upto])]
        b = order[ragged_positions(starts[at:upto], spans[at:upto])]
        at = upto
        if across:
            a, b = a[side[a] != side[b]], b[side[a] != side[b]]
        for part in (slice(0, 8), slice(8, LINES)):  # most pairs fail on a few lines already
            hits = (np.abs(lines[a, part] - lines[b, part]) <= width).sum(axis=1)
            enough = hits >= least - (LINES - 8) if part.start == 0 else hits + before >= least
            a, b, before = a[enough], b[enough], hits[enough]
        close = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
        a, b = a[close], b[close]
        earlier = ((cells[a, :table] == cells[b, :table])
                   & (np.abs(sorts[a, :table] - sorts[b, :table]) <= width)).any(axis=1)
        found.append(np.stack([a[~earlier], b[~earlier]]))
    return np.concatenate(found, axis=1)


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest row that each row's links reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[pairs[0]], root[pairs[1]])
        new = root.copy()
        np.minimum.at(new, pairs[0], low)
        np.minimum.at(new, pairs[1], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_groups(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group them.

    Returns one row per input row: ``id`` (under its own name), ``n_links``, the
    number of other vectors linked directly, ``component_id``, the smallest id
    reachable, and ``kept``, true for that one.  A vector that is null, zero or has a
    null or non-finite component links with nothing; vectors of different length
    never link.  Ids are unique integers.
    """
    source = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    usable = materialize(_usable(source), "vectors")
    equal = materialize(usable.groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("times")), "equal")
    tables, bits = tables_and_bits(equal.count(), cosine)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(0).to_pylist()
            sizes = np.array([len(x) for x in raw])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                cells = _cells(_unit([raw[i] for i in rows]), tables, bits)
                some = batch.take(pa.array(rows))
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [*some.columns, pa.array(np.full(len(rows), size // 8)), pa.array(np.full(len(rows), table)),
                         pa.array(cells[:, table])], ["v", "rep", "times", "size", "tab", "cell"])

    dealt = equal.mapInArrow(deal, "v binary, rep long, times long, size long, tab long, cell long")
    key = ["size", "tab", "cell"]
    blocks = dealt.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("rep", "tab"), F.col("blocks"))
    split = dealt.join(blocks, key).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    split = split.select("v", "rep", "times", "own", *key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        rep, times, own = (group[c].to_numpy() for c in ("rep", "times", "own"))
        unit = _unit(group["v"].to_pylist())
        apart = group["low"][0].as_py() != group["high"][0].as_py()
        pairs = _links_between(unit, group["tab"][0].as_py(), own if apart else np.zeros_like(own), cosine, tables, bits)
        links = np.zeros(len(rep), np.int64)
        np.add.at(links, pairs[0], times[pairs[1]])
        np.add.at(links, pairs[1], times[pairs[0]])
        linked = np.flatnonzero(links)
        return pa.table({"rep": rep[linked], "links": links[linked], "root": rep[_roots(len(rep), pairs)[linked]]})

    found = materialize(split.groupBy(*key, "low", "high").applyInArrow(compare, "rep long, links long, root long"), "links")
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select("rep", "root")).withColumnRenamed("id", "rep")
    classes = equal.join(counts, "rep", "left").join(groups, "rep", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    per_vector = usable.join(classes, "v").select(F.col("id").alias("own_id"), "n_links", "component_id")
    return source.select("id").join(per_vector, F.col("id") == F.col("own_id"), "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
