"""Connected components of a graph given as an edge table, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``edges`` (a, b); component is the smallest node reachable.

    Each round hooks every node onto the smallest label among its neighbours and then
    follows labels of labels, so that long chains shorten by half a round.  Edges
    inside one component leave the table, which so shrinks from round to round.
    """
    links = checkpointed(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    labels = checkpointed(links.select("a").union(links.select("b")).distinct().select(F.col("a").alias("node"), F.col("a").alias("label")))
    while not links.isEmpty():
        # the smallest neighbour of each larger node; stars of roots point at smaller roots only, so no cycles
        parent = checkpointed(links.groupBy(F.col("b").alias("root")).agg(F.min("a").alias("up")))
        while True:
            higher = parent.select(F.col("root").alias("up"), F.col("up").alias("top"))
            step = checkpointed(parent.join(higher, "up", "left").select("root", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")))
            parent = step.select("root", "up")
            if step.where("moved").isEmpty():
                break
        up = parent.select(F.col("root").alias("label"), "up")
        labels = checkpointed(labels.join(up, "label", "left").select("node", F.coalesce("up", "label").alias("label")))
        ends = links
        for side in ("a", "b"):
            ends = ends.join(parent.select(F.col("root").alias(side), "up"), side, "left").withColumn(side, F.coalesce("up", side)).drop("up")
        links = checkpointed(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    return labels.select("node", F.col("label").alias("component"))
