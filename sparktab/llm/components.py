"""Connected components of a graph given as a DataFrame of links.

Each step lets every node point to the neighbour (or itself) that comes first
in a hashed order, and replaces the ends of every link by the nodes they
point to.  A constant share of the nodes disappears per step, so the graph
shrinks geometrically and the number of steps grows with its logarithm, for
long chains as well as for stars.  Everything is joins and grouped minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.storage import materialise


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that is linked to another node.

    ``root`` is some node of the same component, the same one for all its
    members.  Links with a null end and links of a node to itself say
    nothing.  Without links the result is empty.
    """
    current = materialise(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                          .where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while True:
        ends = current.select("a", "b").union(current.select(F.col("b"), F.col("a")))
        first = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("node"))
        towards = materialise(ends.groupBy("a").agg(first.alias("near"))
                              .select(F.col("a").alias("node"), F.least("near", own)["node"].alias("root")), "pointers")
        if steps and towards.isEmpty():
            break
        steps.append(towards)
        current = materialise(
            current.join(towards.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(towards.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = materialise(steps.pop().join(later, "root", "left")
                            .select("node", F.coalesce("last", "root").alias("root")), "roots")
    return roots
