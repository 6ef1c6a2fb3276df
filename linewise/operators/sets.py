"""Set operations over line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Merge inputs by column name and remove repeats within and across them."""
    if not dfs:
        raise ValueError("union_distinct needs at least one input")
    merged = dfs[0]
    for df in dfs[1:]:
        merged = merged.unionByName(df)
    return merged.distinct()


def mirror_edges(edges: DataFrame, src: str = "child", dst: str = "parent") -> DataFrame:
    """Each edge in both directions: ``node, neighbor, direction`` ('out' or 'in')."""
    both = F.array(
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbor"), F.lit("out").alias("direction")),
        F.struct(F.col(dst).alias("node"), F.col(src).alias("neighbor"), F.lit("in").alias("direction")),
    )
    return edges.select(F.inline(both))
