"""Connected components of an undirected graph held as an edge DataFrame.

Two steps alternate until the edges no longer change. The first links every neighbour that is
larger than a node to the smallest node around it, the second does the same for the smaller
neighbours and the node itself. Every component shrinks to a star around its smallest node, in
a number of rounds that grows with the logarithm of its size, not with its longest path. Each
round is an aggregate (combined map-side) and a join, which adaptive execution splits for hubs,
and ends in a checkpoint, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.session import checkpoint_root


def _smallest(edges: DataFrame) -> DataFrame:
    """Per ``src`` the smallest node among itself and its neighbours."""
    return edges.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("dst", "src"))
    return (both.join(_smallest(both), "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")))


def _link_smaller(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = _smallest(down)
    return (down.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .union(least.select("src", F.col("least").alias("dst"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` → ``(node, component)`` where ``component`` is the
    smallest node of the node's component (nodes must be orderable)."""
    checkpoint_root(nodes.sparkSession)
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    before, now = None, _state(links)
    while now != before:
        links = _link_larger(links).where("src != dst").distinct()
        links = _link_smaller(links).where("src != dst").distinct().checkpoint()
        before, now = now, _state(links)
    least = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    return (nodes.select("node").distinct().join(least, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
