"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewhouse.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id that its links reach.

    ``links`` has two long columns, in any direction and with any repeats.
    Returns ``id, component`` for the ids that occur in a link.  Every round
    points each id at its smallest neighbour, shortens those pointers by one
    step and merges ids into what they point at, so the number of rounds grows
    with the logarithm of the longest path.  Each round is written out, which
    keeps plans short and survives lost executors.
    """
    a, b = links.columns[:2]
    edges = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    edges = materialize(edges.distinct(), "links")
    labels = None
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
        nearest = materialize(nearest.select("id", F.least("id", "to").alias("to")), "pointers")
        further = nearest.select(F.col("id").alias("to"), F.col("to").alias("next"))
        step = materialize(nearest.join(further, "to").select("id", F.col("next").alias("to")), "pointers")
        if labels is None:
            labels = step.select("id", F.col("to").alias("component"))
        else:
            moved = step.select(F.col("id").alias("component"), "to")
            labels = materialize(labels.join(moved, "component", "left")
                                 .select("id", F.coalesce("to", "component").alias("component")), "labels")
        edges = (edges.join(step.select(F.col("id").alias("a"), F.col("to").alias("na")), "a")
                 .join(step.select(F.col("id").alias("b"), F.col("to").alias("nb")), "b")
                 .where("na <> nb").select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")))
        edges = materialize(edges.distinct(), "links")
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels
