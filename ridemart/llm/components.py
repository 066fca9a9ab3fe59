"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.common import cut_lineage, join_counted


def _lower_to_least(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of them. ``edges``: (node, other), other < node."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
    tied = join_counted(edges, least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return tied.union(least.select("node", F.col("least").alias("other"))).distinct()


def _raise_to_least(edges: DataFrame) -> DataFrame:
    """Tie the greater neighbours of every node to the least of the node and its neighbours."""
    both = edges.union(edges.select("other", "node"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"), F.count("*").alias("n"))
    return (join_counted(both.where("other > node"), least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge, the component named by its least node.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and rows with NULL don't matter. Stars are drawn around least neighbours, in
    turn among greater and smaller ones, until nothing changes; the number of
    turns grows with the logarithm of the longest chain. Edges of a node with very
    many are combined before they are shuffled, and never gathered in one task.
    """
    a, b = edges.columns
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    current, before = cut_lineage(current), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.hash("node", "other").cast("decimal(38,0)")),
                            F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = cut_lineage(_lower_to_least(cut_lineage(_raise_to_least(current))))
    pairs = current.select("node", F.col("other").alias("component"))
    return pairs.union(pairs.select("component", "component").distinct())
