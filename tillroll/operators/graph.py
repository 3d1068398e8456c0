"""Connected components of an edge table in logarithmically many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import stored_step


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Every node of ``edges`` with the smallest node it is connected to.

    Returns ``node`` and ``component``.  Nodes may be of any orderable type;
    edges with a NULL end and self-loops add nothing.  Each step links the
    larger neighbours of every node to the smallest of its neighbourhood
    (first over all neighbours, then over the smaller ones), so that paths
    shorten by a constant factor until only stars are left.  All work is
    grouping and joining on nodes: no node's neighbours meet in one task.
    """
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = stored_step(links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_smallest_neighbour(both), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        )
        smallest = _smallest_neighbour(large)
        small = large.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored_step(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
