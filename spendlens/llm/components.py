"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``root``), roots included.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Every round ties each node's larger
    neighbours, then its smaller ones, to the smallest it knows of (R. Kiveris et al., Connected
    Components in MapReduce and Beyond, 2014); the number of links never grows, and a few rounds
    suffice. Rounds are written to the shared folder, so a lost executor repeats one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, before = stored(edges, "links"), None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        both = edges.union(edges.select("root", "node")).toDF("of", "other")
        least = both.groupBy("of").agg(F.min("other").alias("least"))
        large = (
            both.join(least, "of")
            .where("other > of")
            .select(F.col("other").alias("node"), F.least("of", "least").alias("root"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(small.union(least.select("node", F.col("least").alias("root"))).distinct(), "links")
    return edges.union(edges.select("root", "root").distinct())
