"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node in ``links`` (a, b); a component is named by its smallest node.

    Links are turned towards the smallest neighbour in alternating steps, first for
    larger and then for smaller neighbours, until every component is a star around its
    smallest node. The number of rows never exceeds that of the links.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, state = stored(ends.distinct(), "links"), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = stored(larger, "links")
        least = stored(larger.groupBy("u").agg(F.min("v").alias("m")), "least")
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
