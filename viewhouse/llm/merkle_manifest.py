"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are leaves, in trees of their own per group; the roots of the groups are the
leaves of one more tree, whose root names the whole dataset.  Digests travel through
the tree as messages: a queue ordered by the receiver's label hands every node the
digests of its children, children before parents.  Spark's sorted shuffle is that
queue between runs of 4096 nodes, a heap is it inside a run.  Afterwards a sweep in
the reverse order hands every node the rest of its proof, from its parent's down to
the leaves.  No task holds more than a run, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewhouse.session import materialize

RUN_LEVELS = 12  # levels of the tree that one task settles at a time
RUN = 1 << RUN_LEVELS
PROOF = "array<struct<before: string, after: string>>"

Step = tuple[str, str]


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of some values: ``-`` for NULL, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's sibling digests, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _parent(label: int) -> int:
    """Labels are level * RUN + place in the level, so that children come before parents."""
    level, place = divmod(label, RUN)
    return (level + 1) * RUN + place // 2


def deliver_digests(digests: list[str], levels: int) -> dict[int, str]:
    """Digests of all nodes over a run of leaves, by label in ascending order."""
    known = dict(enumerate(digests))
    queue = [(_parent(label), label) for label in known] if levels else []
    while queue:
        label, child = heappop(queue)
        children = known[child]
        if queue and queue[0][0] == label:
            children += known[heappop(queue)[1]]
        known[label] = sha256(children.encode()).hexdigest()
        if label < levels * RUN:
            heappush(queue, (_parent(label), label))
    return known


def deliver_proofs(known: dict[int, str], above: tuple[Step, ...], n_leaves: int) -> list[tuple[Step, ...]]:
    """The proof of every leaf of a run, given the proof of the run's top node."""
    proofs = {}
    for label in reversed(known):
        if not proofs:
            proofs[label] = above
            continue
        sibling = known.get(label ^ 1, "")  # the last node of a level can be alone
        step = (sibling, "") if label & 1 else ("", sibling)
        proofs[label] = (step, *proofs[_parent(label)])
    return [proofs[label] for label in range(n_leaves)]


def _levels(nodes_in_tree: int) -> int:
    """Levels over a run until one node is left, of the run or of the whole tree."""
    return RUN_LEVELS if nodes_in_tree > RUN else (nodes_in_tree - 1).bit_length()


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) and ``n``, the number of rows, within each ``tree``; no tree passes through one task."""
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(rows.withColumn("stamp", F.monotonically_increasing_id()), "leaves")
    task = F.shiftright("stamp", 33)  # the rows of a task are numbered one after another from task << 33
    parts = rows.groupBy("tree", task.alias("task")).agg(F.min("stamp").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("size").over(whole).alias("n"))
    return rows.withColumn("task", task).join(materialize(parts, "parts"), ["tree", "task"]).withColumn(
        "place", F.col("stamp") + F.col("shift")).drop("stamp", "task", "shift")


def _runs(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("run", F.shiftright("place", RUN_LEVELS))


def _bands(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and those of every twelfth level above, up to one node a tree: ``tree, place, n, digest``."""

    def settle(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        n = run["n"][0].as_py()
        top = list(deliver_digests(run["digest"].to_pylist(), _levels(n)).values())[-1]
        return pa.table({"tree": run["tree"][:1], "place": run["run"][:1], "n": pa.array([-(-n // RUN)]), "digest": [top]})

    bands = [nodes]
    while len(bands) == 1 or bands[-1].where("n > 1").limit(1).count():
        runs = _runs(bands[-1].select("tree", "place", "n", "digest")).groupBy("tree", "run")
        bands.append(materialize(runs.applyInArrow(settle, "tree string, place long, n long, digest string"), "band"))
    return bands


def _with_proofs(nodes: DataFrame, above: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``proof`` and ``subroot`` to nodes; ``above`` has them for the top of each run."""
    names = ["tree", "place", "digest", "n", *keep]
    kinds = {name: nodes.schema[name].dataType for name in names}

    def settle(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        top, leaves = run.slice(0, 1).to_pylist()[0], run.slice(1)
        above = tuple((step["before"], step["after"]) for step in top["proof"])
        known = deliver_digests(leaves["digest"].to_pylist(), _levels(leaves["n"][0].as_py()))
        proofs = deliver_proofs(known, above, len(leaves))
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        steps = [step for proof in proofs for step in proof]
        steps = pa.StructArray.from_arrays([pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)],
                                           ["before", "after"])
        leaves = leaves.select(names).append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
        return leaves.append_column("subroot", pa.array([top["subroot"]] * len(leaves), pa.string()))

    below = _runs(nodes.select(*names)).withColumns({
        "proof": F.lit(None).cast(PROOF), "subroot": F.lit(None).cast("string")})
    tops = above.select("tree", F.col("place").alias("run"), "proof", "subroot").withColumn("place", F.lit(-1).cast("long"))
    for name in names:
        if name not in tops.columns:
            tops = tops.withColumn(name, F.lit(None).cast(kinds[name]))
    schema = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in kinds.items())
    return below.unionByName(tops).groupBy("tree", "run").applyInArrow(settle, f"{schema}, proof {PROOF}, subroot string")


def merkle_manifest(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their digest.

    In every group, leaves lie in ascending ``order``, NULLs first; every two
    neighbouring nodes become the digest of their joined digests, a last one alone
    the digest of its own, until one is left: the group's subroot.  A group's only
    leaf is its subroot.  Subroots, by group with NULL first, give the root likewise.
    ``proof`` lists what a digest is put between on its way to the root, level by
    level.  All columns of ``leaves`` are kept, so those three names must be free.
    Rows with equal order lie by digest; equal rows each are a leaf.  No rows give
    no rows.
    """
    columns = leaves.columns
    taken = {name: f"c{i}" for i, name in enumerate(columns)}  # any names may come in
    # a group's tree name sorts as the group does, NULL before the empty text
    tree = F.coalesce(F.concat(F.lit("+"), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(f"`{digest}`").alias("digest"),
                         *[F.col(f"`{name}`").alias(short) for name, short in taken.items()])
    rows = _numbered(rows, [*[taken[name] for name in order], "digest"])
    bands = _bands(rows)
    groups = bands[-1].select(F.col("tree").alias("under"), F.lit("").alias("tree"), "digest")
    upper = _bands(_numbered(groups, ["under"]))
    above = upper[-1].select("tree", "place", "digest", F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"))
    top = above.select("digest").first()
    for i in range(len(upper) - 2, -1, -1):
        above = materialize(_with_proofs(upper[i], above, [] if i else ["under"]), "proofs")
    above = above.select(F.col("under").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    for i in range(len(bands) - 2, 0, -1):
        above = materialize(_with_proofs(bands[i], above, []), "proofs")
    found = _with_proofs(rows, above, list(taken.values()))
    return found.select(*[F.col(short).alias(name) for name, short in taken.items()], "subroot",
                        F.lit(top and top[0]).cast("string").alias("root"), "proof")
