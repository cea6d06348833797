"""Ranked search of a document table for a set of items, over trees of shared term paths.

Only terms of the items matter, so every document becomes its vector of these terms,
rarest first.  Vectors with equal beginnings share a path in a tree.  A node knows, for
all documents below, the most occurrences of each term and the smallest length factor,
which bound their scores.  Each item walks the tree depth first, best child first, and
leaves out what cannot enter its best documents.  Tasks build trees of some thousand
documents and keep their best over all of them; Spark merges the tasks' lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from viewhouse.llm.textblocks import Texts, Words, ragged_positions, text_blocks
from viewhouse.session import materialize

ITEM_BYTES = 4_000_000  # text of the items searched in one pass over the documents
ITEMS_TOGETHER = 256  # items that share a tree
TREE_CELLS = 1 << 24  # documents times terms of a tree
LEAF = 32  # documents that need no further branches

_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(texts: Texts) -> Words:
    """Runs of ASCII letters, digits and all characters beyond ASCII."""
    inside = _TERM[texts.data]
    turn = texts.row_starts()
    before, after = np.append(False, inside[:-1])[: len(inside)], np.append(inside[1:], False)[: len(inside)]
    return Words(texts, np.flatnonzero(inside & (~before | turn[:-1])), np.flatnonzero(inside & (~after | turn[1:])) + 1)


@dataclass
class Tree:
    """Documents in the order of their paths, and nodes as ranges of them.

    ``occurrences`` has a row per document, ``most`` one per node; ``shortest`` and
    ``least_id`` are the smallest length factor and id below a node.
    """

    ids: np.ndarray
    factors: np.ndarray
    occurrences: np.ndarray
    ranges: list[tuple[int, int]] = field(default_factory=lambda: [])
    children: list[np.ndarray] = field(default_factory=lambda: [])

    def measure(self) -> None:
        """Fill in the bounds once all nodes are known."""
        self.most = np.stack([self.occurrences[a:b].max(axis=0) for a, b in self.ranges])
        self.shortest = np.array([self.factors[a:b].min() for a, b in self.ranges])
        self.least_id = np.array([self.ids[a:b].min() for a, b in self.ranges])


def grow_tree(ids: np.ndarray, factors: np.ndarray, paths: np.ndarray, counts: np.ndarray, offsets: np.ndarray,
              n_terms: int) -> Tree:
    """Tree of documents whose terms ``paths[offsets[i]:offsets[i + 1]]`` ascend in rarity's order."""
    texts = paths.astype(">u4").tobytes()
    keys = [texts[4 * a : 4 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    order = np.array(sorted(range(len(ids)), key=keys.__getitem__))
    lengths = np.diff(offsets)[order]
    spans = ragged_positions(offsets[order], lengths)
    paths, ends = paths[spans], np.cumsum(lengths)
    firsts = ends - lengths
    occurrences = np.zeros((len(ids), n_terms), np.int64)
    occurrences[np.repeat(np.arange(len(ids)), lengths), paths] = counts[spans]
    tree = Tree(ids[order], factors[order], occurrences, [(0, len(ids))])
    for at, (low, high) in enumerate(tree.ranges):  # grows while it is walked
        shared = int(min(lengths[low], lengths[high - 1]))
        apart = np.flatnonzero(paths[firsts[low] : firsts[low] + shared] != paths[firsts[high - 1] : firsts[high - 1] + shared])
        depth = int(apart[0]) if len(apart) else shared  # the outermost paths share what all share
        if high - low <= LEAF or depth == lengths[high - 1]:
            tree.children.append(np.zeros(0, np.int64))
            continue
        branch = np.where(lengths[low:high] > depth, paths[np.minimum(firsts[low:high] + depth, len(paths) - 1)], -1)
        turns = [*(np.flatnonzero(branch[1:] != branch[:-1]) + 1 + low).tolist(), high]
        found, begin, last = [], low, low
        for turn in turns:  # thin neighbouring branches stay together
            if turn - begin > LEAF and last > begin:
                found.append((begin, last))
                begin = last
            last = turn
        found.append((begin, high))
        if len(found) == 1:
            middle = turns[len(turns) // 2 - 1]
            found = [(low, middle), (middle, high)]
        tree.children.append(np.arange(len(tree.ranges), len(tree.ranges) + len(found)))
        tree.ranges += found
    tree.measure()
    return tree


def scores(occurrences: np.ndarray, factors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted, saturating sums of occurrences, in whole numbers; never lower for more occurrences."""
    return ((1_000_000_000 * occurrences) // (1000 * occurrences + 8 * factors[:, None])) @ weights


def search(tree: Tree, item: tuple[np.ndarray, np.ndarray], best: list[tuple[int, int]], top: int) -> list[tuple[int, int]]:
    """The ``top`` smallest pairs of negative score and id, of ``best`` and the tree."""
    wanted, weights = item

    def bounds(nodes: np.ndarray) -> list[tuple[int, int]]:
        highest = scores(tree.most[np.ix_(nodes, wanted)], tree.shortest[nodes], weights)
        return list(zip((-highest).tolist(), tree.least_id[nodes].tolist()))

    waiting = [(bounds(np.array([0]))[0], 0)]
    while waiting:
        bound, node = waiting.pop()
        if not bound[0] or len(best) == top and bound > best[-1]:
            continue
        inner = tree.children[node]
        if len(inner):
            waiting += sorted(zip(bounds(inner), inner.tolist()), reverse=True)
            continue
        low, high = tree.ranges[node]
        found = scores(tree.occurrences[low:high, wanted], tree.factors[low:high], weights)
        some = np.flatnonzero(found >= (max(-best[-1][0], 1) if len(best) == top else 1))
        best = sorted(best + list(zip((-found[some]).tolist(), tree.ids[low:high][some].tolist())))[:top]
    return best


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id, n, terms, counts``: number of terms of every document, and those in the vocabulary by its order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_blocks(batch.column(1), lower=True):
                words = terms(texts)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                keys, counts = np.unique(words.rows()[known] * len(vocabulary) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array(words.counts()),
                    pa.ListArray.from_arrays(ends, pa.array((keys % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], ["id", "n", "terms", "counts"])

    return materialize(docs.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>"), "term-vectors")


def _document_counts(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Documents that hold each term; then documents with any term, and the terms of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            n = batch["n"].to_numpy()
            total += np.append(np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms), [np.count_nonzero(n), n.sum()])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "docs"])

    counted = vectors.select("n", "terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    total = np.zeros(n_terms + 2, np.int64)
    for row in counted.collect():  # a row per term of the items at most
        total[row["term"]] = row["docs"]
    return total


def _weighted(items: list[Row], vocabulary: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per item its distinct terms, and their weights times their repeats in the item."""
    out = []
    for _, _, texts in text_blocks(pa.array([row["text"] for row in items], pa.string()), lower=True):
        words = terms(texts)
        at = np.searchsorted(vocabulary, words.hashes())
        for a, b in zip(words.first[:-1], words.first[1:]):
            distinct, repeats = np.unique(at[a:b], return_counts=True)
            out.append((distinct, weights[distinct] * repeats))
    return out


def _best_of_tasks(vectors: DataFrame, items: list[Row], vocabulary: np.ndarray, top: int) -> DataFrame:
    """Each task's best documents of every item: ``item`` (its place in the list), ``id, score``."""
    total = _document_counts(vectors, len(vocabulary))
    holding, n_docs, n_all = total[:-2], int(total[-2]), int(total[-1])
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    weighted = _weighted(items, vocabulary, weights)
    groups = []
    for at in range(0, len(weighted), ITEMS_TOGETHER):
        group = weighted[at : at + ITEMS_TOGETHER]
        own = np.unique(np.concatenate([wanted for wanted, _ in group]))
        own = own[np.argsort(holding[own], kind="stable")]  # rarest first
        place = np.full(len(vocabulary), -1)
        place[own] = np.arange(len(own))
        groups.append((at, place, len(own), [(place[wanted], weight) for wanted, weight in group]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in weighted]
        for batch in batches:
            ids, n = batch["id"].to_numpy(zero_copy_only=False), batch["n"].to_numpy()
            factors = 25 + 75 * n * n_docs // max(n_all, 1)
            offsets = batch["terms"].offsets.to_numpy().astype(np.int64)
            held, counts = batch["terms"].values.to_numpy(), batch["counts"].values.to_numpy()
            for at, place, size, group in groups:
                rows = max(TREE_CELLS // max(size, 1), 1)
                for low in range(0, len(ids), rows):
                    high = min(low + rows, len(ids))
                    span = slice(offsets[low], offsets[high])
                    path, row = place[held[span]], np.repeat(np.arange(high - low), np.diff(offsets[low : high + 1]))
                    use = np.flatnonzero(path >= 0)
                    if not len(use):
                        continue
                    use = use[np.lexsort((path[use], row[use]))]
                    docs, starts = np.unique(row[use], return_index=True)
                    tree = grow_tree(ids[low:high][docs], factors[low:high][docs], path[use], counts[span][use],
                                     np.append(starts, len(use)), size)
                    for i, item in enumerate(group, at):
                        if len(item[0]):
                            best[i] = search(tree, item, best[i], top)
        rows = [(i, doc, -score) for i, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.int64()) for k in range(3)], ["item", "id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "item long, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
                     item_text: str = "text", top: int = 10) -> DataFrame:
    """The ``top`` documents of every item by weighted term occurrences.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Rare terms weigh more, repeats saturate, and long documents count
    less.  Returns the item's id and the document's under their own names, ``rank``
    from 1 and ``score``; documents with score 0 are no results, and equal scores go
    by ascending id.  Null and empty texts have no terms: such documents are never
    found, such items find nothing.  Equal rows of items count once; repeated
    documents each are one.  Document ids are integers.
    """
    docs = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    asked = items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text")).where(
        "text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // ITEM_BYTES
    spark, kind = docs.sparkSession, items.schema[item].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, id long, score long, number long")
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        hashes = [terms(texts).hashes() for _, _, texts in
                  text_blocks(pa.array([row["text"] for row in part], pa.string()), lower=True)]
        vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
        if not len(vocabulary):
            continue
        best = _best_of_tasks(_vectors(docs, vocabulary), part, vocabulary, top)
        names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(part)], f"number long, item {kind}")
        found = found.unionByName(best.withColumnRenamed("item", "number").join(names, "number"))
    first = Window.partitionBy("item", "number").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
            .select(F.col("item").alias(item), "rank", F.col("id").alias(id), "score"))
