"""Equi-joins for lookups and family relations.

Joins are declared with the DataFrame API and left to the planner: adaptive
execution turns a join into a broadcast join once one side is measured small
at runtime and splits skewed partitions.  On top of that, ``salted_join``
spreads keys that hold a large share of one side (for example a hub parent
with very many children, or an id shared by a third of all facts) over
several tasks explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a single task should join at most.
TASK_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, task_rows: int = TASK_ROWS) -> dict:
    """Keys with more than ``task_rows`` rows, and over how many tasks each is worth spreading.

    Counts are exact: tasks count their own rows first, so the pass ships one row per
    key and task.  At most one key per ``task_rows`` rows of ``df`` reaches the driver.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > task_rows)
    return {row[0]: -(-row[1] // task_rows) for row in counts.collect()}


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: Mapping, how: str = "inner") -> DataFrame:
    """Equi-join ``left[left_key] == right[right_key]`` with hot keys spread out.

    ``hot`` maps keys of ``left`` to a number of salts.  Their rows are dealt by a hash of
    all columns, so a retried task deals them the same way; columns that tell copies of
    a record apart (such as its place in a file) let even copies spread.  The matching
    ``right`` rows are copied once per salt.  Without hot keys this is a plain join.  ``how``
    is ``inner`` or ``left``; the result has the columns of both sides.
    """
    if not hot:
        return left.join(right, left[left_key] == right[right_key], how)
    spark = left.sparkSession
    # one row per hot key, see ``hot_keys``: a proven bound for the broadcast
    salts = F.broadcast(spark.createDataFrame([*hot.items()], [("_hot"), "_salts"]))
    count = F.coalesce("_salts", F.lit(1))
    salted_left = left.join(salts, left[left_key] == salts["_hot"], "left").withColumn("_salt", F.pmod(F.xxhash64(*left.columns), count))
    salted_right = right.join(salts, right[right_key] == salts["_hot"], "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    salted_left, salted_right = salted_left.select(*left.columns, "_salt"), salted_right.select(*right.columns, F.col("_salt").alias("_right_salt"))
    joined = salted_left.join(salted_right, (F.col(left_key) == F.col(right_key)) & (F.col("_salt") == F.col("_right_salt")), how)
    return joined.drop("_salt", "_right_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    values: Sequence[str],
    default: str = "",
    hot: Mapping | None = None,
) -> DataFrame:
    """Many-to-one LEFT OUTER join: every fact row once, with its looked-up values.

    ``lookup`` must hold at most one row per key.  Facts without a match get
    ``default``.  Facts whose key is in ``hot`` are spread over several tasks
    by salting; the lookup row of such a key is copied once per salt.
    """
    filled = [F.coalesce(F.col(v), F.lit(default)).alias(v) for v in values]
    right = lookup.select(F.col(key).alias("_lookup_key"), *values)
    joined = salted_join(facts, right, key, "_lookup_key", hot or {}, how="left")
    return joined.select(*facts.columns, *filled)


def two_hop_join(
    edges: DataFrame,
    src: str = "child",
    dst: str = "parent",
    names: tuple[str, str] = ("grandchild", "grandparent"),
    hot: Mapping | None = None,
) -> DataFrame:
    """One row per path of exactly two edges: (a.src, b.dst) where a.dst == b.src.

    Repeated edges, cycles and self-loops are kept.  ``hot`` has the middle
    nodes with very many incoming edges; their paths are salted, by all columns of
    ``edges``.
    """
    first = edges.withColumnsRenamed({src: "_from", dst: "_via"})
    second = edges.select(F.col(src).alias("_mid"), F.col(dst).alias("_to"))
    joined = salted_join(first, second, "_via", "_mid", hot or {})
    return joined.select(F.col("_from").alias(names[0]), F.col("_to").alias(names[1]))


def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    key: str,
    value: str,
    names: tuple[str, str] = ("left_values", "right_values"),
) -> DataFrame:
    """Per key found on either side, both sides' values as sorted arrays.

    Repeats are kept.  Values are first counted per (key, side, value), so a
    key with many repeated values ships one row per distinct value; the
    arrays are rebuilt from those counts.
    """
    tagged = left.select(key, F.col(value).alias("_v"), F.lit(0).alias("_side")).unionByName(
        right.select(key, F.col(value).alias("_v"), F.lit(1).alias("_side"))
    )
    counted = tagged.groupBy(key, "_side", "_v").agg(F.count(F.lit(1)).alias("_n"))

    def side(i: int):
        runs = F.sort_array(F.collect_list(F.when(F.col("_side") == i, F.struct("_v", "_n"))))
        return F.flatten(F.transform(runs, lambda r: F.array_repeat(r["_v"], r["_n"].cast("int"))))

    return counted.groupBy(key).agg(side(0).alias(names[0]), side(1).alias(names[1]))
