"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restate.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has two columns of one orderable type; direction, repeats and loops do not matter,
    and edges with a null end are ignored. Returns ``node, component`` for every node with an
    edge to another node; the smallest node of a component is listed too.

    Each pass first links the larger neighbours of every node to its smallest neighbour, then the
    smaller ones, until every component is a star around its smallest node. The number of passes
    grows with the logarithm of the graph's size. A hub's edges are only aggregated and joined, so
    they are combined before the shuffle or split by the skew join.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = written(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct(), "components")
    while not _all_stars(links):
        links = written(_small_star(_large_star(links)), "components")
    return (links.select("node", F.col("to").alias("component"))
            .union(links.select("to", "to").distinct()))


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has one link at most and no node that is linked to has any."""
    ends = (links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into"))
            .union(links.select("to", F.lit(0), F.lit(1))))
    per_node = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return per_node.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))).isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    least = (links.select("node", "to").union(links.select("to", "to"))
             .groupBy("node").agg(F.min("to").alias("least")))
    return (links.select(F.col("to").alias("node"), F.col("node").alias("larger"))
            .join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("to")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    smaller = (links.join(least, "node").where(F.col("to") != F.col("least"))
               .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return smaller.union(least).distinct()
