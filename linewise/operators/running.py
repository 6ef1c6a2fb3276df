"""Running values over a global order, computed range by range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.operators.ordering import in_ranges
from linewise.session import checkpointed


def max_before(df: DataFrame, order: str, value: str, name: str = "max_before") -> DataFrame:
    """For each distinct ``order`` value, the largest ``value`` among rows with a strictly smaller ``order``.

    Returns ``order, name``.  The order domain is split into ranges
    of about equal size; each range computes its own running maximum, and the maxima of
    earlier ranges (one row per range) are carried in by a broadcast.
    """
    per_point = df.groupBy(order).agg(F.max(value).alias("_vmax"))
    bucketed = in_ranges(per_point, order)
    earlier_ranges = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        bucketed.groupBy("_bucket")
        .agg(F.max("_vmax").alias("_bmax"))
        .select("_bucket", F.max("_bmax").over(earlier_ranges).alias("_prior"))
    )
    earlier_points = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.withColumn("_within", F.max("_vmax").over(earlier_points))
        # one row per range: a proven bound for the broadcast
        .join(F.broadcast(prior), "_bucket")
        .select(order, F.greatest("_prior", "_within").alias(name))
    )


def in_order(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` sorted as a whole and written once, with ``_bucket``, a range of rows, and ``_row``, the place in the order.

    Columns that tell equal keys apart let even one key's rows spread over ranges.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # the upper bits of this number are the partition, the lower ones the row in it
    return checkpointed(ranged.withColumn("_row", F.monotonically_increasing_id())).withColumn("_bucket", F.shiftright("_row", 33))


def nearest_known(ordered: DataFrame, value: Column, name: str, after: bool = False) -> DataFrame:
    """``ordered`` (see ``in_order``) with the last ``value`` that isn't null of the rows before each, or the next after it.

    Ranges are searched on their own; what each has to offer the others is one value,
    and these few are sent to every task.  Keys play no part, so let ``value`` hold the key if it matters.
    """
    by = lambda column: F.desc(column) if after else F.asc(column)
    earlier = lambda window, column: window.orderBy(by(column)).rowsBetween(Window.unboundedPreceding, -1)
    valued = ordered.withColumn("_value", value)
    place = F.when(F.col("_value").isNotNull(), F.col("_row"))
    offered = valued.groupBy("_bucket").agg((F.min_by if after else F.max_by)("_value", place).alias("_offer"))
    carried = offered.select("_bucket", F.last("_offer", ignorenulls=True).over(earlier(Window, "_bucket")).alias("_carried"))
    own = F.last("_value", ignorenulls=True).over(earlier(Window.partitionBy("_bucket"), "_row"))
    # one row per range: a proven bound for the broadcast
    return valued.withColumn("_own", own).join(F.broadcast(carried), "_bucket").withColumn(name, F.coalesce("_own", "_carried")).drop("_value", "_own", "_carried")
