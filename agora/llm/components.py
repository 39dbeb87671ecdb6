"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; the result ``node`` and ``root``.
    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest neighbour, until all links lead straight to a root.
    The number of rounds grows with the logarithm of the graph.  Links are
    written to the shared folder between rounds, so a lost executor costs no
    more than the current one.
    """
    spark = links.sparkSession

    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = stored(
        spark,
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component_links",
    )
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(spark, smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "component_links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
