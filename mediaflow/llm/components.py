"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.llm.storage import written


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, label: str = "components") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``a``-``b`` edges with a link.

    Each step points every node at the smallest node among its neighbours: first
    towards larger neighbours, then towards smaller ones.  The edge list never
    grows, and it shrinks to one star per component after a few steps.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = written(pairs, label)
    seen = _checksum(pairs)
    while seen[0]:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .where("a != b"))
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a")
        pairs = written(inward.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(lowest.select("a", F.col("low").alias("b"))).distinct(), label)
        before, seen = seen, _checksum(pairs)
        if seen == before:
            break
    parents = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return parents.union(parents.select("component", "component").distinct())
