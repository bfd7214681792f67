"""Connected components of a graph given as a table of edges.

Every edge points from a larger node to a smaller one.  A round first moves the larger neighbours of
each node to the node's smallest neighbour, then does the same with the smaller ones.  This keeps the
components as they are and shortens all paths together, so that long chains take a number of rounds
that grows with the logarithm of their length.  It ends when every node points straight to the
smallest node of its component.  Minima are combined before the shuffle, and the joins that follow
are ones that adaptive execution can split, so a node with very many neighbours is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwatch.config import ensure_checkpoint_dir


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("node <> near").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has an edge.

    ``a`` and ``b`` name the two columns of the edges, of one orderable type.  Edges with a null end
    and edges from a node to itself link nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    known = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = _downward(known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))).checkpoint()
    before = None
    while True:
        both = links.union(links.select("near", "node"))
        smallest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        up = both.where("near > node").join(smallest, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        up = _downward(up)
        lowest = up.groupBy("node").agg(F.min("near").alias("low"))
        down = up.join(lowest, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        links = _downward(down.union(lowest)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("near").distinct()
    return links.union(roots.select("near", "near")).toDF("node", "component")
