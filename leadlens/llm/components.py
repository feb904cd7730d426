"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.llm.tables import join_counted, saved


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node of links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too.  Links
    turn into stars around the smallest node of each component in a number of
    rounds that grows with the logarithm of the component's size.  Every step
    is an aggregate and a join on a node; the links of nodes that have very many
    are joined where they are, and no node's neighbours are ever gathered.  Null
    ends and links of a node to itself are left out.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("many")).withColumn("low", F.least("u", "low"))
        large = join_counted(both.where("v > u"), least, ["u"], both.count()).select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = saved(large.distinct(), "links")
        low = large.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("many"))
        small = join_counted(large, low, ["u"], large.count()).where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = saved(small.union(low.select("u", F.col("low").alias("v"))).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
