"""Exact similarity join of texts by partitioned signatures.

Texts are sets of word shingles.  Two sets whose Jaccard similarity reaches the
threshold differ in at most ``k`` shingles, where ``k`` follows from their
sizes.  Sets are dealt into size bands, and the shingle domain of a band into
more than ``k / 2`` groups of three parts: in some group similar sets differ in one
shingle at most, so they agree on two of its parts.  Every two parts of a group
are a signature, so every similar pair shares one, and only sets that share a
signature are ever compared.

Links are wanted for grouping, so pairs already in one group need no check.
Two rounds link each set to its closest sharer, which joins even huge groups of
near copies at linear cost; a last round checks every pair still in different
groups, and deals a signature of very many sets over several tasks.  Comparisons
first use a parity sketch, which can only understate a difference, then the
shingles themselves.  The last round's sketches are as long as their sets ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.llm.components import components
from viewhouse.llm.textblocks import MEASURED_BYTES, Texts, map_texts, mixed, ragged_positions, text_blocks
from viewhouse.session import materialize

FEATURE_BITS = 48
SKETCH_WORDS = 4  # 64-bit words of a parity sketch
NEIGHBOURS = 24  # sharers of a signature that a set looks at in the linear rounds
PARTNERS = 3  # closest of them that a set is checked against in a linear round
WORDS_AT_ONCE = 1_000_000  # sketch words compared at once
SHARERS_TOGETHER = 4096  # sets of one signature that a task compares with as many others


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes, ascending in each text, and the offsets of the texts.

    A text with fewer words than a shingle is one shingle; without words it has none.
    """
    found = texts.words()
    hashes, counts = found.hashes(), found.counts()
    begins, shingles = found.windows(words, hashes)
    rows = found.rows()[begins] if len(begins) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        firsts = found.first[short]
        whole = texts.span_hashes(found.starts[firsts], found.ends[firsts])
        for i in range(1, words - 1):
            more = counts[short] > i
            at = firsts[more] + i
            whole[more] = mixed(whole[more] * np.uint64(31) + hashes[at])
        rows, shingles = np.append(rows, short), np.append(shingles, whole)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (shingles >> np.uint64(64 - FEATURE_BITS)))
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    offsets = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return keys & np.uint64((1 << FEATURE_BITS) - 1), np.append(offsets, len(keys))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Wrapping sums of the segments between offsets (0 for empty ones)."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def sketches(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Parity of the features in each of 256 cells: flipped bits never exceed differing features."""
    n = len(offsets) - 1
    rows = np.repeat(np.arange(n), np.diff(offsets))
    cells = (mixed(features) & np.uint64(255)).astype(np.int64)
    odd = (np.bincount(rows * 256 + cells, minlength=n * 256) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, 256), axis=1).view(np.uint64)


def long_sketches(features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parity sketches with about a cell per feature, as words, and the first word of each set.

    Lengths are powers of two from 256 cells on.  The halves of a sketch, joined by
    exclusive or, are the same set's next shorter sketch.
    """
    sizes = np.diff(offsets)
    words = np.maximum(1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64), 64 * SKETCH_WORDS) // 64
    ends = np.append(0, np.cumsum(words))
    cells = (mixed(features) & (np.repeat(words, sizes) * 64 - 1).astype(np.uint64)).astype(np.int64) + 64 * np.repeat(ends[:-1], sizes)
    cells, counts = np.unique(cells, return_counts=True)
    odd = np.zeros(64 * ends[-1], np.uint8)
    odd[cells] = counts & 1
    return np.packbits(odd).view(np.uint64), ends


def most_different(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most features by which two sets of these summed sizes may differ and still link."""
    return (100 - percent) * sizes // (100 + percent)


class Bands:
    """Size bands, each half as wide again as the last, and their numbers of groups."""

    def __init__(self, percent: int):
        self.percent = percent
        low, highs = 1, []
        while low < 1 << 40:
            high = max(low, low * 3 // 2)
            highs.append(high)
            low = high + 1
        self.highs = np.array(highs)
        self.lows = np.append(1, self.highs[:-1] + 1)
        self.allowed = most_different(2 * self.highs, percent)
        # With spare groups, similar sets agree in more than one: in so many of them on parts that are not empty
        self.spare = 2 + self.allowed // 16
        self.shared = self.spare + 1 - self.spare // 2

    def of(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of set and band: each set's own, and the next if larger sets there may link to it."""
        own = np.searchsorted(self.highs, sizes)
        rows = np.flatnonzero(sizes > 0)
        up = rows[100 * sizes[rows] >= self.percent * self.lows[own[rows] + 1]]
        rows, bands = np.append(rows, up), np.append(own[rows], own[up] + 1)
        useful = self.allowed[bands] > 0  # elsewhere only equal sets link
        return rows[useful], bands[useful]


def signatures(features: np.ndarray, offsets: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Rows and signatures of some sets."""
    rows, band = bands.of(np.diff(offsets))
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    allowed = bands.allowed[band]
    groups = allowed // 2 + 1 + bands.spare[band]
    parts = 3 * groups
    sizes = np.diff(offsets)[rows]
    values = features[ragged_positions(offsets[rows], sizes)]
    entry = np.repeat(np.arange(len(rows)), sizes)
    # parts are ranges of the hash domain, so a sorted set already lies part by part
    part = ((values >> np.uint64(16)) * parts[entry].astype(np.uint64)) >> np.uint64(FEATURE_BITS - 16)
    first = np.cumsum(parts) - parts
    slot = first[entry] + part.astype(np.int64)
    edges = np.searchsorted(slot, np.arange(int(parts.sum()) + 1))
    sums = segment_sums(mixed(values), edges)
    # of a group's parts, each signature leaves out one
    sums = (sums.reshape(-1, 3).sum(axis=1, keepdims=True, dtype=np.uint64) - sums.reshape(-1, 3)).ravel()
    sizes = np.diff(edges).reshape(-1, 3)
    empty = sizes.sum(axis=1, keepdims=True) == sizes
    owner = np.repeat(np.arange(len(rows)), parts)
    number = np.arange(len(owner)) - first[owner]
    # Empty signatures are only of use to the rare sets with so many that the others might not suffice
    n_empty = np.bincount(owner[::3], weights=empty.any(axis=1), minlength=len(rows))
    use = ~empty.ravel() | (n_empty > bands.spare[band] // 2)[owner]
    tag = (band[owner].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64)
    return rows[owner[use]], mixed(sums[use] ^ mixed(tag[use] * np.uint64(0x9FB21C651E98DF25)))


def _narrow(values: np.ndarray) -> np.ndarray:
    """The lower six bytes of each value: all of a shingle, and enough of a signature."""
    return np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :6])


def _wide(data: bytes) -> np.ndarray:
    """Values from their lower six bytes."""
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _by_place(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of each stretch of ids, all lowest ones first: ids of neighbours compress well so."""
    data = np.ascontiguousarray(ids).view(np.uint8).reshape(-1, 8)
    return np.concatenate([data[a:b].T.ravel() for a, b in zip(ends[:-1], ends[1:])])


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that lie one after another in ``data``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _shared_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Signatures that two or more sets hold, with an id of each: ``signature, id``.

    Signatures travel packed: one row per task and shard, instead of a row each.
    Of equal sets within a task only the first sends any.
    """
    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), np.zeros(0, np.uint64)
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            packed = np.concatenate(held)
            shard = (packed[:, 0] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            packed, counts = packed[order], np.bincount(shard, minlength=shards)
            some = np.flatnonzero(counts)
            ends = np.append(0, np.cumsum(counts[some]))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(some), _binary(_narrow(packed[:, 0]), 6 * ends), _binary(_by_place(packed[:, 1], ends), 8 * ends)],
                ["shard", "signatures", "ids"])

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, texts in text_blocks(batch.column(1), MEASURED_BYTES, True):
                features, offsets = shingle_sets(texts, words)
                keys = segment_sums(mixed(features), offsets)
                rows, found = signatures(features, offsets, bands)
                distinct, where = np.unique(keys, return_index=True)
                new = np.zeros(len(texts), bool)
                new[where[~np.isin(distinct, seen)]] = True
                seen = np.union1d(seen, distinct)
                sent = new[rows]
                held.append(np.stack([found[sent], ids[first + rows[sent]].astype(np.int64).view(np.uint64)], axis=1))
                if sum(map(len, held)) > 1_000_000:
                    yield flush()
        if sum(map(len, held)):
            yield flush()

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, ids = [], []
        for batch in batches:
            found += [_wide(x) for x in batch.column(1).to_pylist()]
            ids += [np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for x in batch.column(2).to_pylist()]
        if not found:
            return
        signature, id_of = np.concatenate(found), np.concatenate(ids)
        order = np.argsort(signature, kind="stable")
        same = signature[order][1:] == signature[order][:-1]
        kept = order[np.append(same, False) | np.append(False, same)]
        for at in range(0, len(kept), 100_000):
            part = kept[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(signature[part].view(np.int64)), pa.array(id_of[part])], ["signature", "id"])

    packed = docs.select("id", "text").mapInArrow(send, "shard long, signatures binary, ids binary")
    return packed.repartition(shards, "shard").mapInArrow(receive, "signature long, id long")


def _one_per_holders(shared: DataFrame) -> DataFrame:
    """Keep one signature of those that the same sets hold: ``signature, times, id``.

    ``shared``: distinct ``signature, id``.  ``times`` counts the signatures that
    the kept one stands for.  Signatures of a single set go.
    """
    holders = shared.groupBy("signature").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    kept = holders.where("n > 1").groupBy("n", "x", "y").agg(F.min("signature").alias("signature"), F.count("*").alias("times"))
    return shared.join(materialize(kept.select("signature", "times"), "signatures"), "signature")


def _close_pairs(rows: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of sharers in different groups whose sketches allow a link.

    ``rows``: signature, side, times (signatures that it stands for), id, grp, size,
    sketch.  With ``every``, all such pairs that share as many signatures as similar
    sets must, and where a signature has two sides, only pairs across them; else each
    set looks at some sharers and names the closest.
    """

    bands, names_out = Bands(percent), ["a", "b", "n", "least"]

    def pairs_of(table: pa.Table) -> pa.RecordBatch:
        names = ("signature", "side", "times", "grp", "id", "size")
        signature, side, times, grp, ids, size = (table[c].to_numpy() for c in names)
        sketch = table["sketch"].to_pylist()
        width = np.array([len(x) for x in sketch]) // 8
        first_word, sketch = np.append(0, np.cumsum(width)), np.frombuffer(b"".join(sketch), np.uint64)
        by_width = {}
        for words in np.unique(width).tolist():
            longer = np.flatnonzero((width == words) | (width == 2 * words))
            place = np.zeros(len(ids), np.int64)
            place[longer] = np.arange(len(longer))
            word = first_word[longer][:, None] + np.arange(words)
            by_width[words] = place, sketch[word] ^ np.where((width[longer] > words)[:, None], sketch[np.minimum(word + words, len(sketch) - 1)], 0)
        n = len(ids)
        changes = np.flatnonzero(signature[1:] != signature[:-1]) + 1
        ends = np.append(changes, n)
        end = np.repeat(ends, np.diff(np.append(0, ends)))  # of the row's signature
        start = np.arange(n) + 1
        if every:  # rows lie by group: partners begin behind the row's own group
            turns = np.flatnonzero((signature[1:] != signature[:-1]) | (grp[1:] != grp[:-1])) + 1
            turns = np.append(turns, n)
            start = np.repeat(turns, np.diff(np.append(0, turns)))
            begins, many = np.append(0, ends[:-1]), np.diff(np.append(0, ends))
            here = np.add.reduceat(side == 0, begins)
            across = np.repeat(here < many, many)
            start = np.where(across, np.where(side == 0, np.repeat(begins + here, many), end), start)
        else:
            end = np.minimum(end, start + NEIGHBOURS)
        spans = np.maximum(end - start, 0)
        found, at = [], 0
        steps = np.cumsum(spans)
        while at < n:
            together = WORDS_AT_ONCE // SKETCH_WORDS
            upto = max(int(np.searchsorted(steps, (steps[at - 1] if at else 0) + together, "right")), at + 1)
            left = np.repeat(np.arange(at, upto), spans[at:upto])
            right = ragged_positions(start[at:upto], spans[at:upto])
            at = upto
            both = size[left] + size[right]
            fits = (100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])) \
                & (grp[left] != grp[right])
            left, right, both = left[fits], right[fits], both[fits]
            shorter, apart = np.minimum(width[left], width[right]), np.zeros(len(left), np.int64)
            for words, (place, cells) in by_width.items():
                pairs = np.flatnonzero(shorter == words)
                for some in np.array_split(pairs, 1 + len(pairs) * words // WORDS_AT_ONCE):
                    differ = cells[place[left[some]]] ^ cells[place[right[some]]]
                    apart[some] = np.bitwise_count(differ).sum(axis=1, dtype=np.int64)
            near = apart <= most_different(both, percent)
            larger = np.maximum(size[left[near]], size[right[near]])
            found.append(np.stack([ids[left[near]], ids[right[near]], apart[near], times[left[near]],
                                   bands.shared[np.searchsorted(bands.highs, larger)]]))
        a, b, apart, n_shared, least = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
        if every:
            keys = np.stack([np.minimum(a, b), np.maximum(a, b)])
            (low, high), first, pair = np.unique(keys, axis=1, return_index=True, return_inverse=True) \
                if len(a) else (keys, a, a)
            total = np.zeros(len(low), np.int64)
            np.add.at(total, pair.ravel(), n_shared)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (low, high, total, least[first])], names_out)
        a, b, apart = np.append(a, b), np.append(b, a), np.append(apart, apart)
        order = np.lexsort((b, apart, a))
        closest = order[np.append(True, a[order][1:] != a[order][:-1])] if len(a) else order
        return pa.RecordBatch.from_arrays([pa.array(x[closest]) for x in (a, b, apart, apart)], names_out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:  # signatures are ascending; the last of a batch may go on
            if not batch.num_rows:
                continue
            signature = batch["signature"].to_numpy()
            cut = int(np.searchsorted(signature, signature[-1]))
            if cut:
                yield pairs_of(pa.Table.from_batches([*rest, batch.slice(0, cut)]))
                rest = []
            rest.append(batch.slice(cut))
        if rest:
            yield pairs_of(pa.Table.from_batches(rest))

    order = ["signature", "side", "grp", "id"] if every else ["signature", F.xxhash64("id", "signature")]
    sorted_rows = rows.repartition("signature").sortWithinPartitions(*order)
    pairs = sorted_rows.mapInArrow(run, "a long, b long, n long, least long")
    if every:
        counted = pairs.groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("least").alias("least"))
        return counted.where("n >= least").select("a", "b")
    closest = pairs.groupBy("a").agg(F.slice(F.array_sort(F.collect_set(F.struct("n", "b"))), 1, PARTNERS).alias("near"))
    closest = closest.select("a", F.explode("near.b").alias("b"))
    return closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingles reach the similarity, counted exactly."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                keys, sizes = [], []
                for column in (2, 3):
                    raw = batch.column(column).to_pylist()
                    size = np.array([len(x) // 6 for x in raw])
                    keys.append(_wide(b"".join(raw))
                                | (np.repeat(np.arange(len(raw)), size).astype(np.uint64) << np.uint64(FEATURE_BITS)))
                    sizes.append(size)
                merged = np.sort(np.concatenate(keys))
                both = merged[1:][merged[1:] == merged[:-1]] >> np.uint64(FEATURE_BITS)
                common = np.bincount(both.astype(np.int64), minlength=batch.num_rows)
                link = 100 * common >= percent * (sizes[0] + sizes[1] - common)
                yield batch.select(["a", "b"]).filter(pa.array(link))

    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("features").alias("fa")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("features").alias("fb")), "b"))
    return joined.select("a", "b", "fa", "fb").mapInArrow(check, "a long, b long")


def _dealt_evenly(rows: DataFrame) -> DataFrame:
    """Deal the sets of a large signature into blocks; every two of them meet under a name of their own."""
    sizes = materialize(rows.groupBy("signature").agg(F.ceil(F.count("*") / SHARERS_TOGETHER).alias("blocks")).where("blocks > 1"), "large")
    dealt = rows.join(sizes, "signature", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    name = F.when(F.col("blocks") == 1, F.col("signature")).otherwise(
        F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")))
    return dealt.withColumn("signature", name).withColumn("side", (F.col("own") > F.col("other")).cast("int")).drop("blocks", "own", "other")


def _with_long_sketches(rows: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Replace the sketches by longer ones where sets are large."""

    def sketch(texts: Texts) -> dict[str, object]:
        cells, ends = long_sketches(*shingle_sets(texts, words))
        return {"sketch": _binary(cells, 8 * ends)}

    ids = materialize(rows.where(F.col("size") > 64 * SKETCH_WORDS).select("id").distinct(), "large-sets")
    longer = materialize(map_texts(docs.join(ids, "id"), "text", ["id"], "sketch binary", sketch, lower=True), "sketches")
    return rows.withColumnRenamed("sketch", "short").join(longer, "id", "left").withColumn(
        "sketch", F.coalesce("sketch", "short")).drop("short")


def _features_of(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """``id, features``: the shingle sets of the documents in ``pairs``."""

    def sets_of(texts: Texts) -> dict[str, object]:
        features, offsets = shingle_sets(texts, words)
        return {"features": _binary(_narrow(features), 6 * offsets)}

    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    return materialize(map_texts(docs.join(ids, "id"), "text", ["id"], "features binary", sets_of, lower=True), "features")


def similar_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """Group texts that reach each other through similar pairs.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text is the set of its shingles of ``words`` words (all its
    words, if fewer).  Two texts link when their common shingles are at least
    ``percent`` per cent of all their shingles.  Returns one row per input row:
    ``id`` (under its own name), ``n_shingles`` and ``component_id``, the
    smallest id reachable.  A text that is null or has no word has no shingles
    and links with nothing.  Ids are unique integers.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def measure(texts: Texts) -> dict[str, object]:
        features, offsets = shingle_sets(texts, words)
        sketch = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(8 * SKETCH_WORDS), len(texts), [None, pa.py_buffer(sketches(features, offsets))])
        return {"size": np.diff(offsets), "key": segment_sums(mixed(features), offsets).view(np.int64),
                "sketch": sketch.cast(pa.binary())}

    sets = materialize(map_texts(docs, "text", ["id"], "size long, key long, sketch binary", measure, lower=True), "sets")
    # equal sets are one class from here on, named by its smallest id
    classes = sets.where("size > 0").groupBy("key", "size").agg(
        F.min("id").alias("rep"), F.min("sketch").alias("sketch"))
    classes = materialize(classes, "classes")
    shared = _shared_signatures(docs, words, percent)
    shared = (shared.join(sets.select("id", "key", "size"), "id").join(classes.drop("sketch"), ["key", "size"])
              .select("signature", F.col("rep").alias("id")).distinct())
    rows = _one_per_holders(materialize(shared, "sharers"))
    rows = materialize(rows.join(classes.select(F.col("rep").alias("id"), "size", "sketch"), "id"), "held")

    links, groups = None, None
    for every in (False, False, True):
        if groups is None:
            open_rows = rows.withColumn("grp", F.col("id"))
        else:
            grouped = rows.join(groups, "id", "left").withColumn("grp", F.coalesce("component", "id"))
            unsettled = grouped.groupBy("signature").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).where("x < y")
            open_rows = grouped.join(unsettled, "signature", "left_semi")
        open_rows = open_rows.select("signature", F.lit(0).alias("side"), "times", "id", "grp", "size", "sketch")
        if every:
            open_rows = _dealt_evenly(_with_long_sketches(materialize(open_rows, "open"), docs, words))
        pairs = _close_pairs(open_rows, percent, every)
        pairs = materialize(pairs, "pairs")  # a known size lets the planner send few pairs to the sets, not the reverse
        found = materialize(_linked(pairs, _features_of(docs, pairs, words), percent), "links")
        links = found if links is None else links.unionByName(found)
        groups = components(links)
    named = classes.join(groups, classes["rep"] == groups["id"], "left").select(
        "key", "size", F.coalesce("component", "rep").alias("component_id"))
    return sets.join(named, ["key", "size"], "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
