"""Grouped text reports: a header line per key, then that key's lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_report(keys: DataFrame, rows: DataFrame, key: str, header: str, line: Column | str) -> DataFrame:
    """``key, is_header, line`` ordered by key, header first, then lines.

    Every distinct key of ``keys`` gets a header, even without rows.  Rows
    are range-partitioned on (key, header flag, line), so a key with very
    many rows, even identical ones, is split over several ordered partitions.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    headers = keys.select(key).distinct().select(key, F.lit(True).alias("is_header"), F.lit(header).alias("line"))
    # Copies of a line are counted and numbered, so that range partitioning can split
    # even a key whose lines are all the same, and does so alike in every retry.
    details = rows.select(key, line_col.alias("line")).groupBy(key, "line").agg(F.count(F.lit(1)).alias("_n"))
    details = details.select(key, F.lit(False).alias("is_header"), "line", F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    ordered = headers.withColumn("_copy", F.lit(1).cast("long")).unionByName(details)
    return ordered.orderBy(F.asc(key), F.desc("is_header"), F.asc("line"), "_copy").drop("_copy")
