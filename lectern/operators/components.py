"""Connected components of a large graph, with the alternating large-star / small-star method.

Each round is two aggregate-and-join passes over the edge list; the graph
contracts into one star per component, whose centre is the component's
smallest node, in a logarithmic number of rounds however long the chains.
Edges are checkpointed after every round, so lineage stays short and a lost
executor recomputes one round, not the whole loop.  A node of very high degree
only meets aggregates (map-side combined) and equi-joins that adaptive
execution splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, self-loops and repeats removed."""
    return (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    # Every node's smallest neighbour-or-self; larger neighbours are re-linked to it.
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = sym.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return _orient(sym.where(F.col("v") > F.col("u")).join(mins, "u")
                   .select(F.col("v").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    # Every node and its smaller neighbours are re-linked to the smallest of them.
    mins = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(mins, "u")
    return _orient(linked.select(F.col("v").alias("src"), F.col("m").alias("dst"))
                   .unionByName(linked.select(F.col("u").alias("src"), F.col("m").alias("dst"))))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node links to one centre and no centre links onward."""
    per_node = e.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    several = per_node.where(F.col("n") > 1).limit(1).count()
    chained = e.select(F.col("v").alias("u")).distinct().join(per_node.select("u"), "u").limit(1).count()
    return several == 0 and chained == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node; ``component`` is the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has columns ``src`` and ``dst``.
    """
    e = _orient(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    centre = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.select("node").distinct().join(centre, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
