"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b: long) but the smallest of its component.

    ``root`` is that smallest node.  Each round links the neighbours of every node to the
    smallest of them, first the larger neighbours and then the smaller ones, until all
    components are stars; their depth halves about every round.  A node with very many
    neighbours is only ever aggregated and joined, never gathered.  Each round's edges are
    written to the shared folder, which cuts the lineage.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = materialize(edges.distinct(), "components"), None
    while before != (now := _fingerprint(edges)):
        before = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.union(lowest).distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
