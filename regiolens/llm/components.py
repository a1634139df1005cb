"""Connected components of an edge table, by repeated contraction.

Every node moves to the neighbour that comes first in a random order; edges are
then renamed and those within one node vanish.  The graph shrinks by a constant
factor a round, so few rounds are needed even for chains, and no step gathers
the neighbours of a node: minima are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.session import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """From long columns ``a`` and ``b`` to (node, component), the smallest node reachable.

    Only nodes with an edge appear; edges with a null end and loops are ignored.
    """
    spark = edges.sparkSession
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
    edges = truncate_lineage(spark, edges.select("a", "b").where("a != b").distinct(), "edges")
    moves = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        move = both.groupBy("a").agg(F.min(order("b")).alias("first"))
        move = move.select(F.col("a").alias("node"), F.least(order("a"), "first")["node"].alias("target"))
        moves.append(truncate_lineage(spark, move, "moves"))
        for end in ("a", "b"):
            edges = edges.join(moves[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("target", end)
        edges = truncate_lineage(spark, edges.where("a != b").select(F.least("a", "b").alias("a"),
                                                                     F.greatest("a", "b").alias("b")).distinct(), "edges")
    if not moves:
        return spark.createDataFrame([], "node long, component long")
    label = moves[-1]
    for move in reversed(moves[:-1]):
        later = label.select(F.col("node").alias("target"), F.col("target").alias("last"))
        label = move.join(later, "target", "left").select("node", F.coalesce("last", "target").alias("target"))
    smallest = label.groupBy("target").agg(F.min("node").alias("component"))
    return label.join(smallest, "target").select("node", "component")
