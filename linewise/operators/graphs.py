"""Groups of linked nodes: connected components, and cycles of directed edges.

Both work on edge tables and keep one label for each node, so a group of any size costs a
row per node and edge, never a row per pair.  Every round is written to the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.session import checkpointed


def _state(links: DataFrame) -> tuple:
    """Two tables of distinct rows with the same state hold the same rows."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*links.columns).cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node in ``edges``, the component being the smallest node in it.

    Links point from larger to smaller nodes.  In turn, all larger neighbours of a node, and
    then all smaller ones, are linked to its smallest neighbour instead, until each node is
    linked to the smallest of its component alone.  Long chains shrink by a factor each round.
    """
    nodes = checkpointed(edges.select(F.col(a).alias("node")).union(edges.select(F.col(b))).distinct())
    links = checkpointed(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct())
    before = None
    while before != (state := _state(links)):
        before = state
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        wide = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        wide = checkpointed(wide)
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        moved = wide.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = checkpointed(moved.union(least).distinct())
    return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select("node", F.coalesce("low", "node").alias("component"))


def _within_cycles(links: DataFrame) -> DataFrame:
    """``links`` (src, dst) without those that begin or end in a dead end, which no cycle uses."""
    left = links.count()
    while left:
        ends = links.select(F.col("dst").alias("src")).distinct()
        starts = links.select(F.col("src").alias("dst")).distinct()
        links = checkpointed(links.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst"))
        before, left = left, links.count()
        if left == before:
            break
    return links


def cycle_groups(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, cycle_group`` for every node that edges lead from back to itself.

    Nodes that lead to each other share a group, named after the smallest of them.  Dead ends
    are cut off first, generation by generation.  Then each node learns the smallest node that
    leads to it; those that lead back to that one, through nodes that learnt the same, are its
    group.  They leave, and what remains is searched again.  A search takes as many rounds as
    the longest way it has to go.
    """
    links = _within_cycles(checkpointed(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()))
    found = links.select(F.col("src").alias("node"), F.col("src").alias("cycle_group")).limit(0)
    while not links.isEmpty():
        labels = checkpointed(links.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
        moved = labels
        while not moved.isEmpty():
            offers = moved.withColumnRenamed("node", "src").join(links, "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
            step = checkpointed(labels.join(offers, "node", "left").select("node", F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("moved")))
            labels, moved = step.select("node", "label"), step.where("moved").select("node", "label")
        # only links between nodes of one label can lie on a cycle
        names = lambda side: labels.select(F.col("node").alias(side), F.col("label").alias(f"{side}_label"))
        links = checkpointed(links.join(names("src"), "src").join(names("dst"), "dst").where("src_label = dst_label").select("src", "dst", F.col("src_label").alias("label")))
        group = fresh = checkpointed(labels.where("node = label"))
        while not fresh.isEmpty():
            back = links.join(fresh.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"), "label").distinct()
            fresh = checkpointed(back.join(group, "node", "left_anti"))
            group = group.union(fresh)
        group = checkpointed(group)
        # a group of one is a cycle only if its node has an edge to itself
        inner = links.join(group.select(F.col("node").alias("src")), "src", "left_semi").join(group.select(F.col("node").alias("dst")), "dst", "left_semi")
        found = found.union(inner.select(F.col("src").alias("node"), F.col("label").alias("cycle_group")).distinct())
        rest = links.join(group.select(F.col("node").alias("src")), "src", "left_anti").join(group.select(F.col("node").alias("dst")), "dst", "left_anti")
        links = _within_cycles(checkpointed(rest.select("src", "dst")))
    return checkpointed(found)
