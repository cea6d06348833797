"""Pack token sequences into fixed windows by their length histogram.

Shortest pack first: lengths are placed longest first, each into the emptiest
open pack that still holds it.  Only counts per length matter, so a pattern of
lengths stands for all its packs, and the plan is as small as the histogram
however many documents there are.  Documents then find their place in a pattern
by their rank among the documents of the same length.

Texts are cut and their pieces counted in one Python step: an executor keeps as many
Python workers, each with its memory, as steps that follow each other in a task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewhouse.llm.textblocks import ROW, Texts, map_texts
from viewhouse.llm.tokens import encoder, with_end_ids
from viewhouse.session import materialize

PLACE = "struct<shard: int, place: long>"


class LengthCounts:
    """Numbers the rows of a task among those of the same length."""

    def __init__(self, capacity: int):
        self.seen = np.zeros(capacity + 1, np.int64)

    def places(self, lengths: np.ndarray) -> np.ndarray:
        """How many rows of its length came before each of these."""
        order = np.argsort(lengths, kind="stable")
        counts = np.bincount(lengths, minlength=len(self.seen))
        place = np.empty(len(lengths), np.int64)
        place[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts, counts)
        place += self.seen[lengths]
        self.seen += counts
        return place


def token_pieces(docs: DataFrame, keep: list[str], tokenizer: str, end_id: int, capacity: int,
                 text: str = "text") -> DataFrame:
    """Token ids of every text, cut into pieces of at most ``capacity``.

    Every text ends with ``end_id``; a null or empty text is that id alone.
    Returns the ``keep`` columns, ``start`` (the text's ids before the piece),
    ``length``, ``doc_tokens``, ``ids``, little-endian unsigned 32-bit integers, and
    ``at``, which tells ``pack`` the piece's task and its place there among those of its length.
    """
    counted: dict[int, LengthCounts] = {}  # by task attempt

    def cut(texts: Texts) -> dict[str, object]:
        task = TaskContext.get()
        counts = counted.setdefault(task.taskAttemptId(), LengthCounts(capacity))
        ids, offsets = with_end_ids(*encoder(tokenizer).encode(texts), end_id)
        sizes = np.diff(offsets)
        pieces = -(-sizes // capacity)
        rows = np.repeat(np.arange(len(texts)), pieces)
        start = (np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(sizes[rows] - start, capacity)
        bounds = np.append((offsets[rows] + start) * 4, len(ids) * 4).astype(np.int32)
        data = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        at = pa.StructArray.from_arrays(
            [pa.array(np.full(len(rows), task.partitionId(), np.int32)), pa.array(counts.places(length))], ["shard", "place"])
        return {ROW: rows, "start": start, "length": length, "doc_tokens": sizes[rows], "ids": data, "at": at}

    return map_texts(docs, text, keep, f"start long, length long, doc_tokens long, ids binary, at {PLACE}", cut)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths, each with its number of packs, that use up the histogram."""
    open_packs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by free space
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for free in range(capacity, length - 1, -1):
            while left and open_packs.get(free):
                count, lengths = open_packs[free].pop()
                used = min(count, left)
                if count > used:
                    open_packs[free].append((count - used, lengths))
                # what went in is not offered again at this length while larger gaps remain
                open_packs[free - length].append((used, [*lengths, length]))
                left -= used
            if not left:
                break
        if left:
            each = capacity // length
            full, rest = divmod(left, each)
            if full:
                open_packs[capacity - each * length].append((full, [length] * each))
            if rest:
                open_packs[capacity - rest * length].append((1, [length] * rest))
    return [pack for packs in open_packs.values() for pack in packs]


def pack(pieces: DataFrame, capacity: int, length: str = "length", at: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of every row in windows of ``capacity``.

    ``length`` is between 1 and ``capacity``.  The pieces of a sequence follow
    each other without gaps from offset 0.  ``at`` names the column of that name from
    ``token_pieces``, if ``pieces`` are all of its rows; it is not returned.
    """
    @F.pandas_udf(PLACE)
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts, shard = LengthCounts(capacity), TaskContext.get().partitionId()
        for batch in batches:
            yield pd.DataFrame({"shard": np.full(len(batch), shard, np.int32), "place": counts.places(batch.to_numpy())})

    names = [name for name in pieces.columns if name != at]
    held = pieces.select(F.struct(*[pieces[c] for c in names]).alias("row"), pieces[length].alias("length"),
                         (places(pieces[length]) if at is None else pieces[at]).alias("at"))
    held = materialize(held.select("row", "length", "at.*"), "pieces")
    counts = held.groupBy("length", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # Slots of one length, in order: from rank ``first`` on, one per sequence from ``sequence`` on
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for count, lengths in packing_patterns(histogram, capacity):
        offset = 0
        for size in lengths:
            slots[size].append((taken[size], sequence, offset))
            taken[size] += count
            offset += size
        sequence += count
    stride = max(histogram.values(), default=0) + 1
    sizes = sorted(slots)
    table = np.array([slot for size in sizes for slot in slots[size]], np.int64).reshape(-1, 3)
    keys = np.repeat(sizes, [len(slots[size]) for size in sizes]).astype(np.int64) * stride + table[:, 0]

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def slot_of(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        key = lengths.to_numpy() * stride + ranks.to_numpy()
        at = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 1] + key - keys[at], "offset": table[at, 2]})

    placed = held.join(counts.select("length", "shard", "base"), ["length", "shard"])
    placed = placed.withColumn("slot", slot_of("length", F.col("base") + F.col("place")))
    return placed.select(*[F.col("row")[c].alias(c) for c in names], "slot.*")
