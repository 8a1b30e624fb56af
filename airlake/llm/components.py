"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.session import stage


def components(edges: DataFrame) -> DataFrame:
    """The least member of each node's component: node, root. Roots themselves have no row.

    ``edges`` has columns a and b of one sortable type. Alternating stars: every node links its
    greater neighbours, then its lesser ones, to its least neighbour, until nothing changes.
    """
    spark = edges.sparkSession
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        links = stage(spark, links, "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links
        before = state
        both = links.select("node", F.col("root").alias("other")).union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        large = both.join(least, "node").where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("root")
        ).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = small.union(least.select("node", F.col("least").alias("root"))).distinct()
