"""Dealing documents into shards of nearly equal bytes without separating equal texts.

All copies of a text are one group that cannot be divided.  Groups are packed by
best-fit decreasing, twice: parts of the corpus first pack their groups into bins of at
most 64 MB, each task its own, and the bins are then packed into the shards.  The driver
handles one number for each bin only.  The shards' capacity is the smallest at which that many
are enough.  A group that is larger than a bin has one to itself.

A null text counts as empty.  If one group is larger than an equal share, its shard is
larger than the others by as much.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.session import checkpointed

SHARDS = 16
#: A bin has at most so many bytes, and there are at least so many for each shard if texts are small enough.
BIN_BYTES = 64 << 20
_BINS_PER_SHARD = 64
#: Bins in a part that one task packs, and documents that one task numbers, on average.
_PART_BINS = 64
_RUN_ROWS = 100_000


class _Rooms:
    """Open bins by remaining room: a balanced tree of two levels, whose leaves split when they are full."""

    def __init__(self, most: int = 512):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.lowest: list[tuple[int, int]] = [(-1, -1)]
        self.most = most

    def add(self, room: int, number: int) -> None:
        at = bisect_left(self.lowest, (room, number)) - 1
        leaf = self.leaves[at]
        insort(leaf, (room, number))
        if len(leaf) > self.most:
            self.leaves[at:at + 1] = leaf[:self.most // 2], leaf[self.most // 2:]
            self.lowest.insert(at + 1, leaf[self.most // 2])

    def tightest(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room that still holds ``size``."""
        at = bisect_left(self.lowest, (size, -1)) - 1
        for k in range(max(at, 0), len(self.leaves)):
            leaf = self.leaves[k]
            i = bisect_left(leaf, (size, -1))
            if i < len(leaf):
                found = leaf.pop(i)
                if not leaf and k:
                    del self.leaves[k], self.lowest[k]
                return found
        return None


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The bin of each item, and how many bins; an item above the capacity has a bin of its own."""
    bins, count, rooms = np.empty(len(sizes), np.int64), 0, _Rooms()
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        room, number = rooms.tightest(size) or (capacity, count)
        count += number == count
        bins[i] = number
        if room > size:
            rooms.add(room - size, number)
    return bins, count


def into_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, at the smallest capacity found for which so many shards are enough."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    low = max(-(-int(sizes.sum()) // shards), int(sizes.max()))
    best, count = best_fit_decreasing(sizes, low)
    if count <= shards:
        return best
    high = 2 * low
    best, _ = best_fit_decreasing(sizes, high)  # always enough: all but one bin are at least half full
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        tried, count = best_fit_decreasing(sizes, middle)
        low, high, best = (low, middle, tried) if count <= shards else (middle, high, best)
    return best


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size (bytes of the text plus one), text_crc32, shard and slot, the row's number in its shard."""
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = checkpointed(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("copies_of")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    capacity = min(BIN_BYTES, total // (shards * _BINS_PER_SHARD) + 1)
    parts = total // (capacity * _PART_BINS) + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("copies_of")
        return table.append_column("bin", pa.array(best_fit_decreasing(table["bytes"].to_numpy(), capacity)[0]))

    groups = rows.groupBy("copies_of").agg(F.sum("size").alias("bytes")).withColumn("part", F.pmod(F.xxhash64("copies_of"), F.lit(parts)))
    binned = checkpointed(groups.groupBy("part").applyInArrow(pack, "copies_of string, bytes long, part long, bin long"))
    bins = binned.groupBy("part", "bin").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values(["part", "bin"])
    bins["shard"] = into_shards(bins["bytes"].to_numpy(np.int64), shards)
    placed = spark.createDataFrame(pa.Table.from_pandas(bins[["part", "bin", "shard"]].astype("int64"), preserve_index=False)) if len(bins) else binned.select("part", "bin", F.lit(0).alias("shard"))

    run = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(count // _RUN_ROWS + 1)).alias("run")
    dealt = checkpointed(rows.join(binned.join(placed, ["part", "bin"]).select("copies_of", "shard"), "copies_of").select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), run))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size"))
    return dealt.withColumn("number", number).join(offsets, ["shard", "run"]).select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, with nearly equal bytes in all 16."""
    dealt = sharded(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
