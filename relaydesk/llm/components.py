"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaydesk.llm.shared import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of
    ``edges`` (``a``, ``b``, both long).

    Each round points every node to its smallest neighbour and contracts the graph, in
    turn by value (which resolves stars at once) and by a hash drawn for the round (which
    halves long chains), so the rounds grow with the logarithm of the graph. Only tables
    are passed on from round to round.
    """
    pairs = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    labels = None
    number = 0
    while number == 0 or not pairs.isEmpty():
        def order(node: str, number: int = number):
            return F.struct((F.xxhash64(F.lit(number), node) if number % 2 else F.lit(0).cast("long")).alias("draw"),
                            F.col(node).alias("node"))

        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy("a").agg(F.min(order("b")).alias("best"))
                         .select(F.col("a").alias("node"), F.least("best", order("a"))["node"].alias("parent")), "parents")
        to_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        to_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        if labels is None:
            labels = parents.withColumnRenamed("parent", "root")
        else:
            labels = (labels.join(parents.select(F.col("node").alias("root"), "parent"), "root", "left")
                      .select("node", F.coalesce("parent", "root").alias("root")))
        pairs = stored(pairs.join(to_a, "a").join(to_b, "b").where("pa <> pb")
                       .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "edges")
        number += 1
    labels = stored(labels, "labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", F.least("node", "component").alias("component"))
