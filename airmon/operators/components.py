"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmon.tables import brief_shuffles, shared_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``u, v``): ``node, component``.

    Every round first links the larger neighbours of a node to its smallest neighbour,
    then all smaller ones.  The graph turns into stars around the smallest nodes in a
    number of rounds that grows with the logarithm of its size.  Rounds are cut by
    checkpoints.  Nodes that are the smallest of their component are not listed.
    """
    shared_dir(edges.sparkSession)
    with brief_shuffles(edges.sparkSession):
        stars = _stars(edges)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _stars(edges: DataFrame) -> DataFrame:
    """Checkpointed edges ``u, v`` from each node to the smallest of its component."""
    u, v = F.col("u"), F.col("v")
    edges = edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(low, "u").where(v > u).select(v.alias("u"), F.least("u", "m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
        edges = small.union(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges
        before = after
