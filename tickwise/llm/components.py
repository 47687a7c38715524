"""Connected components of an edge table that no single machine can hold.

Alternating star operations (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014): each round hangs every node's neighbours onto the smallest
node around it, until each component is one star around its smallest node.  A
node's minimum is combined before the shuffle, and a node with very many
neighbours is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node onto its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours onto the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes of ``edges``.

    ``edges`` has two columns of one orderable type, the ends of each edge in
    either order; repeats, loops and edges with a null end do no harm.  Nodes
    without an edge to another node are absent from the result.  Each round is
    written to the session's shared folder, so that a lost executor costs no more
    than the round it was in.
    """
    x, y = edges.columns
    current = materialize(
        edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y))).distinct(), "edges")
    before = _signature(current)
    while before[0]:
        current = materialize(_small_star(_large_star(current)), "edges")
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
