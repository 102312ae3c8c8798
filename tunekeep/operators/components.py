"""Connected components of an undirected graph held as an edge DataFrame.

Alternates the large-star and small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014) until the edges
form stars centred on each component's smallest node.  Each round is a
min-aggregate (combined map-side) and a join that adaptive execution can split,
so a node with a huge neighbourhood never lands whole in one task.  Lineage is
cut with ``checkpoint()`` every round, in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunekeep.operators.joins import dealt_anew


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nb = _neighbours(edges)
    low = nb.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return (nb.join(dealt_anew(low, "u"), "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    nb = _neighbours(edges).filter(F.col("v") <= F.col("u"))
    low = nb.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    moved = nb.join(dealt_anew(low, "u"), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(centre).filter(F.col("a") != F.col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a centre and no node is both.

    Both rounds keep each component connected, so a star forest means every
    component has collapsed onto its smallest node.
    """
    roles = (edges.select(F.col("a").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("hub"))
             .unionByName(edges.select(F.col("b").alias("n"), F.lit(0).alias("leaf"),
                                       F.lit(1).alias("hub"))))
    bad = (roles.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.sum("hub").alias("hub"))
           .filter((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("hub") > 0))))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest node.

    ``edges`` has string columns ``a`` and ``b``.
    """
    # Edges point from the larger node to the smaller, as the rounds emit them.
    current = (edges.filter(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint())
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge joins a node to its component's smallest node.
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).distinct()
