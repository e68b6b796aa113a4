"""Scores of a graph's nodes, where links from highly scored nodes count for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushboard.session import checkpointed


def link_scores(nodes: DataFrame, links: DataFrame, follow: float = 0.85, within: float = 1e-4) -> DataFrame:
    """``node`` and ``score`` for every row of ``nodes`` (one column of different ids); the scores add up to 1.

    A reader starts at a random node and at each step follows a link with
    probability ``follow``, by weight, or else starts again; at a node without
    links it always starts again. A node's score is the share of time spent there.
    ``links`` has source, target and weight, each pair once, between nodes of ``nodes``.

    Restarts reach every node alike, so each score is in proportion to 1 plus
    what arrives over paths of one link, of two, and so on. Each pass adds one
    length for the nodes that links lead to. What the longer paths still bring
    lies between two multiples of the last addition, given by its slowest and
    fastest growth; the passes end when these bounds fix every score to ``within`` of itself.
    """
    weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = checkpointed(links.join(weights, "source").select("source", "target", (follow * F.col("weight") / F.col("total")).alias("share")))
    # No growth is known yet: the nodes that nothing leads to would count in it.
    known = F.lit(0.0).alias("before"), (1 + F.sum("share")).alias("score"), F.sum("share").alias("gain")
    scores = checkpointed(shares.groupBy(F.col("target").alias("node")).agg(*known))
    while True:
        growth = F.when(F.col("before") > 0, F.col("gain") / F.col("before"))
        slowest, fastest, largest, arriving = scores.agg(F.min(growth), F.max(growth), F.max(F.col("gain") / F.col("score")), F.sum("gain")).first()
        longer = 0.0
        if not arriving or arriving * follow / (1 - follow) <= within:  # all that is left, even if one node got it
            break
        if fastest is not None and fastest < 1:
            least, most = slowest / (1 - slowest), fastest / (1 - fastest)
            if (most - least) / 2 * largest <= within:
                longer = (least + most) / 2
                break
        passed = shares.join(scores, F.col("source") == F.col("node")).groupBy("target").agg(F.sum(F.col("share") * F.col("gain")).alias("passed"))
        gain = F.coalesce("passed", F.lit(0.0))
        grown = scores.join(passed, F.col("node") == F.col("target"), "left")
        scores = checkpointed(grown.select("node", F.col("gain").alias("before"), (F.col("score") + gain).alias("score"), gain.alias("gain")))

    reached = scores.select(F.col("node").alias("reached"), (F.col("score") + longer * F.col("gain")).alias("score"))
    every = nodes.toDF("node").join(reached, F.col("node") == F.col("reached"), "left").select("node", F.coalesce("score", F.lit(1.0)).alias("score"))
    total = every.agg(F.sum("score")).first()[0]
    return every.withColumn("score", F.col("score") / F.lit(total))
