"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import saved


def _stars(pairs: DataFrame, larger: bool) -> DataFrame:
    """One contraction step: tie each node's neighbours to the smallest node it knows of.

    With ``larger`` only neighbours above the node move, else only those below it. The minimum is
    an aggregate with map-side combine and comes back by a join, so that a node with very many
    neighbours never has to fit in one task.
    """
    if larger:
        pairs = pairs.union(pairs.select("b", "a"))
    else:
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = pairs.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select("a", F.col("m").alias("b")).union(moved.select("b", "m"))
    return moved.where("a != b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``, any order, copies and loops allowed).

    Returns ``node`` and ``component``, the smallest node reachable from it; nodes without an edge
    to another node are left out, and an empty edge table gives an empty result. Alternates two
    contraction steps until every component is a star around its smallest node.
    """
    pairs = saved(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while True:
        pairs = saved(_stars(_stars(pairs, True), False), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
