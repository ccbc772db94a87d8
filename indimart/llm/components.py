"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.storage import save


def _state(edges: DataFrame) -> tuple:
    """A digest that tells whether a set of edges has changed."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: bigint) with its component.

    Returns ``node`` and ``component``, the smallest node id in the component.
    Nodes without an edge to another node are left out.

    Alternates two steps until nothing changes: link every node's larger
    neighbours to its smallest one, then its smaller neighbours likewise. Both
    only aggregate and join by node, so the work per step is linear in the edges,
    and the number of steps grows with the logarithm of the component size.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = save(edges.filter("a != b").distinct(), "edges")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = save(large.distinct(), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = save(small.union(least).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
