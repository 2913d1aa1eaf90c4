"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows.  The edge
set shrinks to stars around each component's smallest node in a number of
rounds that grows with the logarithm of the graph, also for long chains.
Minima are combined before the shuffle, so a node with a large share of all
edges is no bottleneck, and each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.sizing import reliable_checkpoint


def _to_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges with ``m``, the smallest neighbour of ``u``; one row (u, m) per node u)."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u"), smallest


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge to another node.

    ``component`` is the smallest node reachable.  Edges may repeat and point
    either way; edges with a null end and loops are ignored, so a node
    without other edges is absent.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"), F.col(b).alias("b"))
    edges = edges.where("a != b").select("u", "v").distinct()
    edges = reliable_checkpoint(edges)
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        joined, _ = _to_smallest(both)
        larger = joined.where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        joined, smallest = _to_smallest(larger)
        smaller = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = reliable_checkpoint(smaller.unionByName(smallest.withColumnRenamed("m", "v")).distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    centres = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        centres.withColumn("component", F.col("node")))
