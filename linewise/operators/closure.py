"""Transitive closure of an edge list, in steps that double in length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.joins import hot_keys, salted_join
from linewise.session import checkpointed


def ancestors(edges: DataFrame, src: str = "child", dst: str = "parent", max_depth: int | None = None, people: DataFrame | None = None) -> DataFrame:
    """Every (person, ancestor) pair reachable by a chain of >= 1 edges, with the shortest length.

    Once all pairs up to k generations apart are known, those up to 2k apart follow: the first
    k generations of a shortest chain end at someone from whom at most k more are left.  So the
    known pairs are read once for each doubling, not for each generation, and cycles end because
    only pairs not found before are kept.  Names are numbered first and put back at the end.
    Each step is checkpointed to the shared checkpoint folder, which cuts the lineage and
    lets a lost executor recompute from the last step instead of from the
    start.  Ancestors that very many people reach are spread over several tasks.  ``people``
    (distinct ``person``) limits whose ancestors are returned.
    """
    named = checkpointed(edges.select(F.col(src).alias("_child"), F.col(dst).alias("_parent")).distinct())
    if people is not None:
        # chains from these people lead only through them and through parents
        inner = people.select(F.col("person").alias("_child")).union(named.select("_parent")).distinct()
        named = checkpointed(named.join(inner, "_child", "left_semi"))
    # an edge without a name at one end leads nowhere, so it is only a result itself
    loose = named.where("_child is null or _parent is null").select(F.col("_child").alias("person"), F.col("_parent").alias("ancestor"), F.lit(1).alias("depth"))
    nodes = checkpointed(named.select(F.col("_child").alias("name")).union(named.select("_parent")).distinct().withColumn("id", F.monotonically_increasing_id()))
    ids = lambda name, number: nodes.select(F.col("name").alias(name), F.col("id").alias(number))
    known = fresh = checkpointed(named.join(ids("_child", "person"), "_child").join(ids("_parent", "ancestor"), "_parent").select("person", "ancestor", F.lit(1).alias("depth")))
    reach = 1
    while max_depth is None or reach < max_depth:
        half = fresh.where(F.col("depth") == reach).select("person", F.col("ancestor").alias("_at"))
        if half.isEmpty():
            break
        rest = known.select(F.col("person").alias("_via"), "ancestor", (F.col("depth") + reach).alias("depth"))
        if max_depth is not None:
            rest = rest.where(F.col("depth") <= max_depth)
        further = salted_join(half, rest, "_at", "_via", hot_keys(half, "_at")).groupBy("person", "ancestor").agg(F.min("depth").alias("depth"))
        fresh = checkpointed(further.join(known, ["person", "ancestor"], "left_anti"))
        known = known.unionByName(fresh)
        reach *= 2
    if people is not None:
        loose = loose.join(people, "person", "left_semi")
        known = known.join(nodes.join(people.select(F.col("person").alias("name")), "name", "left_semi").select(F.col("id").alias("person")), "person", "left_semi")
    return known.join(ids("_ancestor", "ancestor"), "ancestor").join(ids("_person", "person"), "person").select(
        F.col("_person").alias("person"), F.col("_ancestor").alias("ancestor"), "depth").union(loose)
