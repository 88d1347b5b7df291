"""Connected components of a graph held as a table of edges.

Edges are rewired towards the least id in reach: in turn, every node passes its least
neighbour on to its larger and to its smaller neighbours. The graph keeps its components
and shrinks to stars whose centre is the least id. The reach doubles with each round,
so a chain of a thousand ids needs about ten rounds, and there is no limit on length.

A round is two aggregations, which combine on the map side, and two joins on plain keys,
which adaptive execution splits when one node has very many edges. Each round's edges are
written to the shared work folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def _rewire(edges: DataFrame) -> DataFrame:
    """One round over edges (hi, lo) with hi > lo."""
    both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("m")).unionByName(
        edges.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
    least = both.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("least"))
    up = both.where("m > n").join(least, "n").select(F.col("m").alias("hi"), F.col("least").alias("lo"))
    least = up.groupBy("hi").agg(F.min("lo").alias("least"))
    down = up.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return down.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just that one, a centre."""
    roles = edges.select(F.col("hi").alias("n"), F.lit(1).alias("smaller"), F.lit(0).alias("centre")).unionByName(
        edges.select(F.col("lo").alias("n"), F.lit(0).alias("smaller"), F.lit(1).alias("centre")))
    return not (roles.groupBy("n").agg(F.sum("smaller").alias("smaller"), F.max("centre").alias("centre"))
                .where("smaller > 0 AND smaller + centre > 1").agg(F.count("*")).first()[0])


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``) with the least id they reach.

    Returns (node, component_id), one row per node that has an edge. Edges with a null end
    are left out; an edge from a node to itself only names the node.
    """
    nodes = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = materialize(nodes.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .distinct(), "edges")
    alone = links.where("hi = lo").select("hi", "lo")
    links = links.where("hi > lo")
    while not _are_stars(links):
        links = materialize(_rewire(links), "edges")
    stars = links.unionByName(links.select(F.col("lo").alias("hi"), "lo")).unionByName(alone)
    return stars.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component_id"))


def connected_components(edges: DataFrame, node: str, attr: str,
                         nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the least node id linked to it through shared attributes.

    ``edges`` holds (node, attr) pairs: ids are linked when they share an attribute value,
    such as an e-mail address. ``nodes`` optionally adds nodes without edges. Returns
    (node, component_id).
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(attr).alias("a")).where("a IS NOT NULL").distinct()
    least = pairs.groupBy("a").agg(F.min("n").alias("least"))
    links = pairs.join(least, "a").select("n", "least")
    for extra in (edges, nodes):
        if extra is not None:
            alone = extra.select(F.col(node).alias("n"))
            links = links.unionByName(alone.withColumn("least", F.col("n")))
    return components(links, "n", "least").select(F.col("node").alias(node), "component_id")
