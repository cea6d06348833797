"""Token ids as grammar-compressed shards with random access.

Documents lie in ascending order of id.  Each shard is compressed by itself:
frequent pairs of neighbouring ids are replaced by new symbols, round after
round until none is left, and every round's rules refer to symbols of earlier
rounds.  A long passage that often recurs so becomes a few symbols.  A shard
stores its rules, how many ids each symbol stands for, and where each document
begins, so that one document is decoded without the rest.  Shards are rows of
Parquet files, written under Spark's commit protocol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewhouse.llm.textblocks import ragged_positions, text_blocks
from viewhouse.llm.tokens import encoder, with_end_ids
from viewhouse.session import materialize

LEAST_USES = 12  # a rule must be used so often in its shard to be worth its bytes
BUCKET_BITS = 18  # buckets in which pairs are counted first; more of them only save sorting
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
SHARD_ROW = ("first_symbol long, rules binary, symbol_lengths binary, sequence binary, "
             "doc_ids binary, doc_starts binary, n_tokens long")


def compress(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Replace frequent pairs: the remaining sequence, the rules, and the first new symbol.

    Rule ``i`` stands for symbol ``first + i`` and is a pair of earlier symbols.
    ``end_id`` is never part of a rule, so documents stay apart.
    """
    sequence = ids.astype(np.uint32)
    first = known = int(ids.max()) + 1 if len(ids) else 0
    rules: list[np.ndarray] = []
    at = np.arange(len(sequence) - 1)  # where a pair may be frequent
    while len(at):
        pairs = (sequence[at].astype(np.uint64) << np.uint64(32)) | sequence[at + 1]
        # equal pairs share a bucket, so a bucket with few pairs has no frequent one
        bucket = (pairs * _SPREAD) >> np.uint64(64 - BUCKET_BITS)
        full = np.bincount(bucket.view(np.int64), minlength=1 << BUCKET_BITS) >= LEAST_USES
        maybe = full[bucket] & (sequence[at] != end_id) & (sequence[at + 1] != end_id)
        at, pairs = at[maybe], pairs[maybe]
        ordered = np.sort(pairs)
        turns = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        often = ordered[turns[np.diff(np.append(turns, len(ordered))) >= LEAST_USES]] if len(ordered) else ordered
        if not len(often):
            break
        which = np.minimum(np.searchsorted(often, pairs), len(often) - 1)
        hit = often[which] == pairs
        match, which = at[hit], which[hit]
        # of overlapping matches in a row, every second is taken
        begins = np.flatnonzero(np.append(True, np.diff(match) != 1))
        taken = (np.arange(len(match)) - np.repeat(begins, np.diff(np.append(begins, len(match))))) % 2 == 0
        match, which = match[taken], which[taken]
        used = np.zeros(len(often), bool)
        used[which] = True
        sequence[match] = known + (np.cumsum(used) - 1)[which]
        keep = np.ones(len(sequence), bool)
        keep[match + 1] = False
        sequence = sequence[keep]
        rules.append(np.stack([often[used] >> np.uint64(32), often[used] & np.uint64(2**32 - 1)], axis=1).astype(np.uint32))
        # pairs of older symbols were rare before and can only have grown rarer
        new = np.append(sequence >= known, False)
        at = np.flatnonzero(new[:-1] | new[1:])
        at = at[at < len(sequence) - 1]
        known += int(used.sum())
    return sequence, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), first


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(len(rules), np.int64)
    inner, at = rules >= first, np.maximum(rules.astype(np.int64) - first, 0)
    while len(rules):  # rules refer to earlier rounds only, so each turn settles one round more
        longer = np.where(inner, lengths[at], 1).sum(axis=1)
        if (longer == lengths).all():
            break
        lengths = longer
    return lengths


def expand(sequence: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that a stretch of a sequence stands for."""
    new = sequence >= first
    if not len(rules) or not new.any():
        return sequence
    # what each symbol in use stands for, one symbol after the other
    used = np.zeros(len(rules), bool)
    used[sequence[new] - first] = True
    parts = first + np.flatnonzero(used).astype(np.uint32)
    owner = np.flatnonzero(used)
    while (inner := parts >= first).any():
        width = inner + 1
        place = np.cumsum(width) - width
        opened = np.repeat(parts, width)
        pair = rules[parts[inner] - first]
        opened[place[inner]], opened[place[inner] + 1] = pair[:, 0], pair[:, 1]
        parts, owner = opened, np.repeat(owner, width)
    lengths = np.bincount(owner, minlength=len(rules))
    starts = np.cumsum(lengths) - lengths
    # plain ids lie behind these parts, as they stand in the sequence
    symbol = np.where(new, sequence.astype(np.int64) - first, 0)
    start = np.where(new, starts[symbol], len(parts) + np.arange(len(sequence)))
    return np.append(parts, sequence)[ragged_positions(start, np.where(new, lengths[symbol], 1))]


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, followed by ``end_id``, and write the shards to a new folder ``path``.

    A null or empty text is ``end_id`` alone.  Ids are integers; equal ones lie side by side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for start, end, texts in text_blocks(batch.column(1)):
                ids, offsets = with_end_ids(*encoder(tokenizer).encode(texts), end_id)
                sequence, rules, first = compress(ids, end_id)
                lengths = expansion_lengths(rules, first)
                each = np.where(sequence >= first, lengths[np.maximum(sequence.astype(np.int64) - first, 0)], 1) \
                    if len(rules) else np.ones(len(sequence), np.int64)
                starts = np.searchsorted(np.cumsum(each) - each, offsets)
                narrow = np.uint16 if first + len(rules) < 1 << 16 else np.uint32
                yield pa.RecordBatch.from_pylist([{
                    "first_symbol": first, "rules": rules.tobytes(), "symbol_lengths": lengths.astype(np.uint32).tobytes(),
                    "sequence": bytes([np.dtype(narrow).itemsize]) + sequence.astype(narrow).tobytes(),
                    "doc_ids": keys[start:end].tobytes(), "doc_starts": starts.astype(np.int64).tobytes(),
                    "n_tokens": len(ids)}])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ranges = max(rows.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = rows.repartitionByRange(ranges, "id").sortWithinPartitions("id").mapInArrow(run, SHARD_ROW)
    (shards.withColumn("shard", F.monotonically_increasing_id())  # ascending as the ids are
     .write.option("compression", "zstd").parquet(path))


def read_documents(shards: DataFrame) -> DataFrame:
    """Decode all documents: ``doc_id, start, n_tokens, ids`` from the rows of shard files.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    # the upper bits of a shard's number tell its writing task: sum per task, then over tasks
    sizes = shards.select("shard", "n_tokens", F.shiftright("shard", 33).alias("task"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.groupBy("task").agg(F.sum("n_tokens").alias("total")).select(
        "task", F.coalesce(F.sum("total").over(before.orderBy("task")), F.lit(0)).alias("earlier"))
    inside = F.coalesce(F.sum("n_tokens").over(before.partitionBy("task").orderBy("shard")), F.lit(0))
    starts = sizes.select("shard", "task", inside.alias("inside")).join(tasks, "task").select(
        "shard", (F.col("earlier") + F.col("inside")).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sequence, rules, first = shard_symbols(row)
                ids = expand(sequence, rules, first)
                docs, places = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["doc_starts"], np.int64)
                offsets = token_offsets(row, sequence)[places]
                data = pa.Array.from_buffers(pa.binary(), len(docs), [
                    None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(row["before"] + offsets[:-1]), pa.array(np.diff(offsets)), data],
                    ["doc_id", "start", "n_tokens", "ids"])

    # joined while compressed: decoded ids never move
    return shards.join(materialize(starts, "shard-starts"), "shard").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def shard_symbols(row: dict[str, object]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence, rules and first new symbol of a shard row."""
    narrow = {2: np.uint16, 4: np.uint32}[row["sequence"][0]]
    sequence = np.frombuffer(row["sequence"], narrow, offset=1).astype(np.uint32)
    return sequence, np.frombuffer(row["rules"], np.uint32).reshape(-1, 2), row["first_symbol"]


def token_offsets(row: dict[str, object], sequence: np.ndarray) -> np.ndarray:
    """Ids before each symbol of a shard's sequence, and at its end."""
    lengths = np.frombuffer(row["symbol_lengths"], np.uint32).astype(np.int64)
    each = np.ones(len(sequence), np.int64)
    new = sequence >= row["first_symbol"]
    each[new] = lengths[sequence[new] - row["first_symbol"]] if len(lengths) else 1
    return np.append(0, np.cumsum(each))


def read_one(row: dict[str, object], doc_id: int) -> np.ndarray:
    """Decode a single document of a shard, touching only its own symbols."""
    sequence, rules, first = shard_symbols(row)
    at = int(np.searchsorted(np.frombuffer(row["doc_ids"], np.int64), doc_id))
    starts = np.frombuffer(row["doc_starts"], np.int64)
    return expand(sequence[starts[at] : starts[at + 1]], rules, first)
