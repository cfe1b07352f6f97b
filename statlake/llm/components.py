"""Connected components of a graph given as edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.session import checkpointed


def _pointed_at_least(neighbours: DataFrame) -> DataFrame:
    """``neighbours`` (a, b) with ``least``, the smallest of ``a`` and what it is joined to."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    return neighbours.join(least, "a").withColumn("least", F.least("a", "least"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that isn't the smallest of its component; ``root`` is.

    In turn, every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Edges never grow in number, and the steps grow with
    the logarithm of the longest path. Only a count and a checksum reach the
    driver. Each step is written to the checkpoint folder.
    """
    downward = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, before = checkpointed(downward(edges)), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state in (before, (0, None)):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        outward = _pointed_at_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        inward = _pointed_at_least(downward(outward))
        edges = checkpointed(downward(inward.select(F.col("b").alias("a"), F.col("least").alias("b"))
                                      .union(inward.select("a", F.col("least").alias("b")))))
