"""Removal of long passages that occur more than once, found by a family of suffix arrays.

Two equal strings of the wanted length have the same least gram at the same place.
So the texts are cut into stretches that start at such a gram, and only these places
are suffixes worth keeping.  A batch of texts gets a sorted array of its suffixes,
which is scanned against the arrays of all earlier batches; arrays of like size merge,
so there are never more than a logarithm of them.  Suffixes are ordered by the
fingerprint of their wanted bytes, which is all that equality needs.

First stretches are compared as a whole.  Only where a gram recurs but its stretch
does not, or does so for the first time, is every single start compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.llm.textblocks import Texts, mixed, ragged_positions, text_blocks
from viewhouse.session import materialize

GRAM = 0.4  # length of a gram, as a share of the wanted length
BATCH = 1 << 16  # suffixes that enter the family together
BLOCK_BYTES = 500_000  # text whose suffixes are found at once; their arrays take many times as much
BLOCKS_PER_SHARD = 64
ZSTD_LEVEL = 6  # blocks are shuffled twice

# What a family says of a suffix: held once, first of several, or a later one
ONCE, FIRST, LATER = 0, 1, 2


class SuffixFamily:
    """Sorted arrays of suffix fingerprints, each at least twice as long as the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # fingerprints, ascending, and who brought them
        self.marks = np.zeros(BATCH, np.uint8)
        self.size = 0

    def add(self, prints: np.ndarray) -> None:
        """Take in a batch; suffixes are numbered in the order in which they come."""
        bringer = np.arange(self.size, self.size + len(prints))
        self.size += len(prints)
        while self.size > len(self.marks):
            self.marks = np.append(self.marks, np.zeros_like(self.marks))
        order = np.argsort(prints, kind="stable")
        prints, bringer = self._merged(prints[order], bringer[order])
        for level, owner in self.levels:
            at = np.minimum(np.searchsorted(level, prints), len(level) - 1)
            match = level[at] == prints
            self.marks[owner[at[match]]] = FIRST
            self.marks[bringer[match]] = LATER
            prints, bringer = prints[~match], bringer[~match]
        if not len(prints):
            return
        self.levels.append((prints, bringer))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            both = [np.concatenate(x) for x in zip(self.levels.pop(-2), self.levels.pop())]
            order = np.argsort(both[0], kind="stable")
            self.levels.append((both[0][order], both[1][order]))

    def _merged(self, prints: np.ndarray, bringer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep the first of equal suffixes of a sorted batch."""
        new = np.append(True, prints[1:] != prints[:-1])
        if not new.all():
            self.marks[bringer[~new]] = LATER
            # a first one may turn out as a later one when it meets the older levels
            self.marks[bringer[np.append(~new[1:], False) & new]] = FIRST
        return prints[new], bringer[new]


class Suffixes:
    """Some suffixes of a block of texts, as it sends them: distinct, by shard and fingerprint."""

    def __init__(self, prints: np.ndarray, shards: int):
        # grams are the least of their surroundings, so their own high bits say little
        shard = ((mixed(prints) >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        self.order = np.lexsort((prints, shard))
        prints, shard = prints[self.order], shard[self.order]
        new = np.append(True, (prints[1:] != prints[:-1]) | (shard[1:] != shard[:-1]))[: len(prints)]
        self.new, self.prints, self.shard = new, prints[new], shard[new].astype(np.int64)

    def by_shard(self, block: int) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, self.shard[1:] != self.shard[:-1])[: len(self.shard)])
        ends = 8 * np.append(starts, len(self.prints))
        data = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(self.prints))])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), block)), pa.array(self.shard[starts]), data],
                                          ["block", "shard", "prints"])

    def verdicts(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per suffix: whether it occurs more than once, and whether it is the first that does."""
        number = np.cumsum(self.new) - 1
        several = np.bincount(number, minlength=len(marks)) > 1
        shared, first = np.zeros(len(self.order), bool), np.zeros(len(self.order), bool)
        shared[self.order] = ((marks != ONCE) | several)[number]
        first[self.order] = self.new & (marks != LATER)[number]
        return shared, first & shared


class Stretches:
    """Starts of a block at which ``length`` bytes follow in their text, by the least gram behind them."""

    def __init__(self, texts: Texts, length: int):
        self.texts, self.length = texts, length
        gram = max(int(length * GRAM), 1)
        room = np.maximum(np.diff(texts.offsets) - length + 1, 0)
        self.starts = ragged_positions(texts.offsets[:-1], room)
        if not len(self.starts):
            self.first = self.grams = self.count = np.zeros(0, np.int64)
            return
        n = len(texts.data) - gram + 1
        hashes = texts.span_hashes(slice(0, n), slice(gram, n + gram))
        least = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(n, dtype=np.uint64)  # of equal grams, the leftmost
        width, window = 1, length - gram + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
        owner = (least[self.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        self.count = np.diff(np.append(self.first, len(self.starts)))
        self.grams = hashes[owner[self.first]]

    def suffixes(self, shards: int) -> Suffixes:
        """The gram of every stretch, then all text that its starts touch."""
        if not len(self.starts):
            return Suffixes(np.zeros(0, np.uint64), shards)
        last = self.starts[self.first + self.count - 1]
        whole = self.texts.span_hashes(self.starts[self.first], last + self.length)
        return Suffixes(np.append(self.grams, whole), shards)

    def settle(self, marks: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, Suffixes]:
        """Mask of repeated starts by whole stretches; the starts still to compare, and their suffixes."""
        shared, first = self.suffixes(shards).verdicts(marks)
        n = len(self.first)
        compare = shared[:n] & (~shared[n:] | first[n:])
        at = np.flatnonzero(np.repeat(compare, self.count))
        starts = self.starts[at]
        prints = self.texts.span_hashes(starts, starts + self.length) if len(at) else np.zeros(0, np.uint64)
        return np.repeat(shared[n:], self.count), at, Suffixes(prints, shards)


def _stored(docs: DataFrame) -> DataFrame:
    """The texts in blocks of half a megabyte: ``block, ids, sizes, data``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_blocks(batch.column(1), BLOCK_BYTES):
                ids = batch.column(0).slice(first, end - first)
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids], pa.list_(pa.int64())), pa.array([np.diff(texts.offsets)], pa.list_(pa.int64())),
                    pa.array([pa.Codec("zstd", ZSTD_LEVEL).compress(texts.data.tobytes(), asbytes=True)], pa.binary())], ["ids", "sizes", "data"])

    rows = docs.mapInArrow(run, "ids array<long>, sizes array<long>, data binary")
    return materialize(rows.withColumn("block", F.monotonically_increasing_id()), "texts")


def _texts(batch: pa.RecordBatch, row: int) -> Texts:
    offsets = np.append(0, np.cumsum(batch["sizes"][row].values.to_numpy())).astype(np.int64)
    data = pa.decompress(batch["data"][row].as_buffer(), int(offsets[-1]), "zstd", asbytes=True) if offsets[-1] else b""
    return Texts(np.frombuffer(data, np.uint8), offsets)


def _marks(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    """What the shards said of a block's suffixes, in the order in which it sent them."""
    parts = batch[name][row].as_py() or []
    return np.frombuffer(b"".join(part["marks"] for part in parts), np.uint8)


def _compared(sent: DataFrame, shards: int, name: str) -> DataFrame:
    """Pass all suffixes through a family per shard: ``block`` and an array of ``shard, marks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, senders, waiting = SuffixFamily(), [], []
        for batch in batches:
            for block, shard, prints in zip(*(batch.column(i).to_pylist() for i in range(3))):
                waiting.append(np.frombuffer(prints, np.uint64))
                senders.append((block, shard, len(waiting[-1])))
                if sum(map(len, waiting)) >= BATCH:
                    family.add(np.concatenate(waiting))
                    waiting = []
        if waiting:
            family.add(np.concatenate(waiting))
        at = 0
        for i in range(0, len(senders), 4096):
            part = senders[i : i + 4096]
            marks = []
            for _, _, size in part:
                marks.append(family.marks[at : at + size].tobytes())
                at += size
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in part], pa.int64()), pa.array([x[1] for x in part], pa.int64()), pa.array(marks, pa.binary())],
                ["block", "shard", "marks"])

    marks = sent.repartition(shards, "shard").mapInArrow(run, "block long, shard long, marks binary")
    by_block = marks.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", "marks"))).alias(name))
    return materialize(by_block, name)


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes found more than once.

    Texts are taken as UTF-8; strings never cross them, overlapping ones count, and
    all are judged on the texts as given, so no copy is spared.  Returns a row per
    input row: ``id`` (under its own name), ``n_bytes``, ``spans`` (start and end of
    the removed runs of bytes, in order) and ``kept``, the remaining bytes.  A null
    text is an empty one.  Ids are integers and are only passed on; repeated rows
    are texts of their own.  Strings count as equal if
    their 64-bit fingerprints are.
    """
    blocks = _stored(docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text")))
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count() // BLOCKS_PER_SHARD)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield Stretches(_texts(batch, row), length).suffixes(shards).by_shard(batch["block"][row].as_py())

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                _, _, open_starts = Stretches(_texts(batch, row), length).settle(_marks(batch, "whole", row), shards)
                yield open_starts.by_shard(batch["block"][row].as_py())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = _texts(batch, row)
                found = Stretches(texts, length)
                repeated, at, single = found.settle(_marks(batch, "whole", row), shards)
                repeated[at] |= single.verdicts(_marks(batch, "single", row))[0]
                yield _without(texts, found.starts[repeated], length, batch["ids"][row].values)

    sent = "block long, shard long, prints binary"
    whole = _compared(blocks.select("block", "sizes", "data").mapInArrow(stretches, sent), shards, "whole")
    judged = blocks.join(whole, "block", "left")
    single = _compared(judged.select("block", "sizes", "data", "whole").mapInArrow(starts, sent), shards, "single")
    rows = judged.join(single, "block", "left").mapInArrow(
        cut, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return rows.withColumnRenamed("id", id)


def _without(texts: Texts, starts: np.ndarray, length: int, ids: pa.Array) -> pa.RecordBatch:
    """Texts without the ``length`` bytes behind each of ``starts``."""
    depth = np.zeros(len(texts.data) + 1, np.int32)
    depth[starts] = 1
    depth[starts + length] -= 1  # starts are distinct, and so are ends
    gone = np.append(np.cumsum(depth[:-1]) > 0, False)
    edge = np.append(True, gone[1:] != gone[:-1]) | texts.row_starts()
    begins = np.flatnonzero(edge & gone)
    ends = np.append(np.flatnonzero(edge), len(gone) - 1)
    ends = ends[np.searchsorted(ends, begins, "right")]
    rows = np.searchsorted(begins, texts.offsets)
    base = np.repeat(texts.offsets[:-1], np.diff(rows))
    spans = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.StructArray.from_arrays(
        [pa.array(begins - base), pa.array(ends - base)], ["start", "end"]))
    kept = np.append(0, np.cumsum(~gone[:-1]))[texts.offsets]
    data = pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(texts.data[~gone[:-1]].tobytes())])
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(texts.offsets)), spans, data], ["id", "n_bytes", "spans", "kept"])
