"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logdock.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    links of a node with itself don't matter. Nodes without links to others
    are absent. Each round points every neighbour of a node at the node's
    smallest neighbour (first among larger, then among smaller neighbours),
    which takes a number of rounds that grows with the logarithm of the
    longest chain. It ends when the links form stars around smallest nodes. Rounds are stored in the shared folder, so a lost executor
    costs at most one round.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while _unfinished(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outward = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(inward.select("e.a", "e.b").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _unfinished(edges: DataFrame) -> bool:
    """Whether some node still has two smaller neighbours, or a smaller and a larger one."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return bool(nodes.agg(F.max(F.expr("up > 1 or up + down > 1"))).first()[0])
