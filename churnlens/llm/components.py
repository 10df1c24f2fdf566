"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from churnlens.llm.shared import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of its component.

    ``component`` is the smallest node reachable. Each pass hangs the larger neighbours of a
    node on the smallest one, from the node's view and then from its parent's, until only
    stars remain; the number of passes grows with the logarithm of the longest chain. No
    node's neighbours are ever gathered in one place: passes are sums and sort-merge joins, so
    that no table of links passes through the driver.
    """
    edges = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .where("hi > lo").distinct(), "links")
    mark = _fingerprint(edges)
    while True:
        both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(
            edges.select("lo", "hi"))
        least = both.groupBy("n").agg(F.min("m").alias("low")).select(
            "n", F.least("n", "low").alias("low"))
        large = both.where("m > n").join(least.hint("merge"), "n").select(
            F.col("m").alias("hi"), F.col("low").alias("lo")).distinct()
        parent = large.groupBy("hi").agg(F.min("lo").alias("low"))
        joined = large.join(parent.hint("merge"), "hi")
        small = joined.select("hi", F.col("low").alias("lo")).union(
            joined.where("lo > low").select("lo", "low")).distinct()
        edges = stored(small, "links")
        previous, mark = mark, _fingerprint(edges)
        if mark == previous:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
