"""Total orders and global numbering without a single-partition step.

``Window.orderBy(...)`` with no partitioning moves every row into one task.
These operators number rows by *value ranges* instead:

1. rows are range-partitioned, so that each partition holds one range of values, and
   written once with their partition's number; Spark picks the cut points from a sample
   of whole values, so long common prefixes don't put them out of balance;
2. per-range row counts (one row per range) become offsets;
3. rows are numbered within their range and shifted by the range's offset.

Ties are collapsed before numbering (one run per distinct value with its
count), so a value held by a third of all rows is a single row until the
final, evenly spread expansion of runs into positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import checkpointed

# Rows per expansion cell when runs are turned back into numbered rows.
CELL_ROWS = 1 << 16


def in_ranges(df: DataFrame, col: str, ranges: int | None = None, name: str = "_bucket") -> DataFrame:
    """``df`` with the number of the value range of ``col`` that each row is in, in ascending order.

    Written once to the checkpoint folder, so every later pass and every retry agrees on
    the ranges.  Equal values share a range.  There are ``ranges`` of them, or as many as
    the session has shuffle partitions, and some may be empty.
    """
    dealt = df.repartitionByRange(ranges, col) if ranges else df.repartitionByRange(col)
    return checkpointed(dealt.withColumn(name, F.spark_partition_id()))


def _bucket_offsets(bucketed: DataFrame, weight: Column) -> DataFrame:
    """``_bucket, _offset``: rows before each bucket (one row per bucket)."""
    sizes = bucketed.groupBy("_bucket").agg(F.sum(weight).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("long").alias("_offset"))


def dense_number(df: DataFrame, col: str, buckets: int | None = None, name: str = "position") -> DataFrame:
    """Dense rank 1..D of the distinct values of a column; strings in byte order."""
    ranged = in_ranges(df.select(col).distinct(), col, buckets)
    within = Window.partitionBy("_bucket").orderBy(col)
    # one row per range: a proven bound for the broadcast
    numbered = ranged.withColumn("_rn", F.row_number().over(within)).join(F.broadcast(_bucket_offsets(ranged, F.lit(1))), "_bucket")
    return numbered.select((F.col("_offset") + F.col("_rn")).alias(name), col)


def number_rows(
    df: DataFrame,
    col: str,
    buckets: int | None = None,
    cell_rows: int = CELL_ROWS,
    name: str = "position",
) -> DataFrame:
    """Number all rows 1..N in ascending ``col`` order; ties take consecutive numbers.

    Returns ``position, col``; rows without a value are left out.  Rows are first
    collapsed into runs (one per distinct value, with its count), in one pass over the
    input, and the runs are numbered by value range; each run is then cut along a fixed
    grid of ``cell_rows`` positions and the cells are spread over tasks
    before being expanded, so no task expands more than a few cells.
    """
    runs = df.select(col).where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = in_ranges(runs, col, buckets)
    upto = Window.partitionBy("_bucket").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        ranged.withColumn("_end", F.sum("_n").over(upto))
        .join(F.broadcast(_bucket_offsets(ranged, F.col("_n"))), "_bucket")
        .select(
            col,
            (F.col("_offset") + F.col("_end") - F.col("_n") + 1).alias("_first"),
            (F.col("_offset") + F.col("_end")).alias("_last"),
        )
    )
    cell = F.lit(cell_rows).cast("long")
    pieces = placed.select(
        col,
        "_first",
        "_last",
        F.explode(F.sequence(_cell_of(F.col("_first"), cell), _cell_of(F.col("_last"), cell))).alias("_cell"),
    ).select(
        col,
        "_cell",
        F.greatest(F.col("_first"), F.col("_cell") * cell + 1).alias("_start"),
        F.least(F.col("_last"), (F.col("_cell") + 1) * cell).alias("_stop"),
    )
    spread = pieces.repartition("_cell")
    return spread.select(F.explode(F.sequence("_start", "_stop")).alias(name), col)


def _cell_of(position: Column, cell: Column) -> Column:
    return F.floor((position - 1) / cell).cast("long")


def repeat_rows(df: DataFrame, times: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column; in steps of at most ``cell_rows``."""
    cells = df.where(F.col(times) > 0).withColumn("_cell", F.explode(F.sequence(F.lit(0).cast("long"), _cell_of(F.col(times), F.lit(cell_rows)))))
    inside = F.least(F.lit(cell_rows).cast("long"), F.col(times) - F.col("_cell") * cell_rows)
    return cells.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), inside))).drop("_cell", "_copy", times)


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Total ascending order, NULL last; strings compare by UTF-8 bytes."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])
