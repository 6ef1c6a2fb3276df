"""Strings that are one edit apart, found through what is left when a character is taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_pairs(strings: DataFrame, col: str) -> DataFrame:
    """``a, b`` with a < b (by bytes), for each pair of the distinct strings in ``col`` that one edit makes equal.

    An edit inserts, deletes or replaces one character.  Strings that differ by a replacement
    have the same rest when the character at that place is taken out of both; a string with one
    character less is itself the rest of the longer one.  Rests meet by their hashes, and every
    pair meets once: of a run of equal characters, only the first is taken out for a shorter string.
    Every string has a row for each of its characters there, which no size estimate foresees, so
    these tables are always shuffled and never sent whole to each task.
    """
    s = F.col("s")
    rest = lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))
    char = lambda i: F.substring(s, i, F.lit(1))
    names = strings.where(F.length(col) > 0).select(F.col(col).alias("s")).distinct()
    cut = F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.struct(i.alias("at"), F.xxhash64(rest(i)).alias("rest"), ((i > 1) & (char(i) == char(i - 1))).alias("repeats")))
    variants = names.select("s", F.length("s").alias("size"), F.inline(cut))

    left, right = variants.select(F.col("s").alias("a"), "size", "at", "rest"), variants.select(F.col("s").alias("b"), "size", "at", "rest")
    same_ends = lambda x, y, i: (F.substring(x, F.lit(1), i - 1) == F.substring(y, F.lit(1), i - 1)) & (F.substring(x, i + 1, F.col("size")) == F.substring(y, i + 1, F.col("size")))
    replaced = left.hint("merge").join(right, ["size", "at", "rest"]).where("a < b").where(same_ends(F.col("a"), F.col("b"), F.col("at"))).select("a", "b")

    shorter = names.select(F.col("s").alias("short"), F.length("s").alias("size"), F.xxhash64("s").alias("rest"))
    longer = variants.where(~F.col("repeats")).select("s", (F.col("size") - 1).alias("size"), "rest", "at")
    inserted = longer.hint("merge").join(shorter, ["size", "rest"]).where(rest(F.col("at")) == F.col("short"))
    return replaced.union(inserted.select(F.least("s", "short"), F.greatest("s", "short")))
