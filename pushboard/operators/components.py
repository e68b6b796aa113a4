"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushboard.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node that a link joins to a smaller one.

    ``links`` has two columns of long ids. Alternating star operations hang
    every node under ever smaller neighbours until each hangs under its root;
    the number of passes grows with the logarithm of a component's size, and
    links stay in the cluster. Each pass is checkpointed. Null ids and links of
    a node to itself say nothing and are left out.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    stars = checkpointed(stars.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38)"))).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        hung = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        others = hung.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = checkpointed(others.union(least).distinct())
    return stars
