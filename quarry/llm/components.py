"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges(a, b)``.

    Each round hangs the neighbours of every node on the smallest one known to it, first the larger
    neighbours and then the smaller ones.  The number of rounds grows with the logarithm of the
    graph, also for long chains, and no node's neighbours are ever gathered in one place.  Self
    loops and repeated edges do no harm; null ends are dropped.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "component-edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        joined = large.join(_lowest(large), "a")
        small = joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(joined.select("a", F.col("low").alias("b"))).distinct()
        edges = stored(small, "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
