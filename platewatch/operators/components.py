"""Connected components by alternating large-star and small-star steps.

Every node points at the smallest neighbour it knows; the large-star step hangs
a node's larger neighbours under that minimum, the small-star step its smaller
ones.  Depth shrinks by about half each round, so a chain of n links needs about
log(n) rounds, whatever the order of its nodes.  Both steps are a
partial-aggregated minimum and an equi-join, so a node with very many links is
combined map-side and its join is split by adaptive skew handling.  The edge
table is checkpointed to the shared checkpoint folder every round: lineage stays
short and a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour (or to itself, if smaller)."""
    both = edges.select("hi", "lo").union(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    both = both.toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.join(least, "node").where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("hi"), F.least("node", "least").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (edges.join(least, "hi").where(F.col("lo") != F.col("least"))
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()


def edge_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge that is not its component's least node.

    Nodes are compared in their natural order (text order for strings).  Edges
    may repeat, run in either direction or join a node to itself; edges with a
    NULL end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    star = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    state = None
    while True:
        # Both counters come from one pass over the checkpointed edges.
        now = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return star.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state, star = now, _small_star(_large_star(star)).checkpoint()


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """(node, component): each node with the least node of its component.

    ``edges`` holds (node, key) pairs; nodes sharing a key are linked, and links
    are transitive.  Every node of ``edges`` is returned, with ties and repeats once.
    """
    links = edges.select(F.col(node).alias("node"), F.col(key).alias("key"))
    first = links.groupBy("key").agg(F.min("node").alias("first"))
    moved = edge_components(links.join(first, "key"), "node", "first").withColumnRenamed("node", "moved")
    nodes = links.select("node").distinct()
    return (nodes.join(moved, nodes["node"] == moved["moved"], "left")
            .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component")))
