"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it can reach.

    ``edges`` has two columns of node ids; direction, repeated edges and edges
    from a node to itself do not matter, and edges with a null end are ignored.
    Returns ``node`` and ``component``, one row per node that has an edge to
    another node; an empty table gives an empty result.

    Each pass ties every node's larger neighbours to its smallest one, and then
    its smaller neighbours to the smallest (the alternating star algorithm).  The
    passes needed grow with the logarithm of the graph, every pass works on the
    edges alone, and its result is written to the shared checkpoint folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    pairs = materialize(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct())
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        tied = _to_smallest(both.where("near > node"), both)
        closer = _to_smallest(tied, tied)
        own = tied.groupBy("node").agg(F.min("near").alias("near"))
        pairs = materialize(closer.unionByName(own).where("node != near").distinct())
    roots = pairs.select(F.col("near").alias("node"), "near").distinct()
    return pairs.unionByName(roots).select("node", F.col("near").alias("component"))


def _to_smallest(pairs: DataFrame, around: DataFrame) -> DataFrame:
    """Tie each pair's ``near`` to the smallest of ``node`` and its neighbours in ``around``."""
    smallest = around.groupBy("node").agg(F.min("near").alias("least"))
    joined = pairs.join(smallest, "node")
    return joined.select(F.col("near").alias("node"), F.least("node", "least").alias("near")).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())
