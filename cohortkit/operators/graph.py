"""Connected components by alternating star contraction.

Edges point from the larger to the smaller id.  A *large star* step hangs every
larger neighbour of a node on the smallest id around it, a *small star* step
does the same for the smaller neighbours.  Both keep components whole, and
repeating them turns each component into one star around its smallest id in a
number of rounds that grows with the logarithm of the longest chain.

Every step uses per-node minimums (partial aggregates) and joins on node ids,
whose skewed partitions adaptive execution splits, so a hub with a third of all
edges is never gathered in one task.  Each round is written to the shared work
folder: lineage stays short, and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m"))
    return (around.where("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")),
                    F.sum(F.xxhash64("lo", "hi").cast("decimal(20,0)"))).first()
    return tuple(row)


def edge_components(edges: DataFrame) -> DataFrame:
    """``edges``: columns ``a`` and ``b`` of one type; self-loops, NULLs and repeats are
    harmless.  Returns ``id, component`` for every id with an edge to another id;
    component is the smallest id that can be reached."""
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "edges")
    before = _signature(stars)
    while before[0]:
        stars = stored(_small_star(_large_star(stars)), "stars")
        after = _signature(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            .union(stars.select("lo", "lo").distinct()))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes``: column ``id``; ``links``: columns ``id`` and ``key``, ids sharing a key
    being linked.  Returns ``id, component`` for every node, component being the
    smallest id of its component.  Each key becomes a star around its smallest id, so
    a key shared by many ids costs one edge per id, never a pair of ids."""
    links = links.select("id", "key")
    first = links.groupBy("key").agg(F.min("id").alias("b"))
    found = edge_components(links.join(first, "key").select(F.col("id").alias("a"), "b"))
    return (nodes.select("id").distinct().join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
