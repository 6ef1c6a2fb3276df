"""Mixing sources of documents to target sizes by entropy balancing.

Among all ways to take documents several times, in part or not at all, the one that
meets each source's target and stays closest (in relative entropy over words) to taking
everything once gives a document the rate exp(tilt of its source), cut off at the most
copies allowed.  The tilts minimise a convex dual; Newton steps for all sources at once
need one aggregation over the documents each, and a bracket catches steps that overshoot.

Rates then become whole copies.  Within parts of a source documents are taken from large
to small and each decision makes up for the words that earlier ones took too many or too
few, so a source ends within a few words per part of its target, and reruns agree.

Null texts have no words and are never taken.  Null sources are a source of their own.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.session import checkpointed

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix, as a share of all words, and copies of one document at most.
MIX_SHARE = 1.5
MOST_COPIES = 2
#: Words in a part of a source, on average.
_PART_WORDS = 1 << 20


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def share_out(total: float, weights: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """``total`` split by weight; what a share has above its limit goes to the others by weight."""
    shares, open_ = np.zeros(len(limits)), limits > 0
    while open_.any() and total - shares.sum() > 1e-9 * total:
        level = (total - shares[~open_].sum()) / weights[open_].sum()
        full = open_ & (level * weights >= limits)
        shares[open_] = (level * weights)[open_]
        if not full.any():
            break
        shares[full] = limits[full]
        open_ &= ~full
    return shares


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target of each source in (source, size); weights repeat over the sorted sources."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    totals["order"] = [(s is None, (s or "").encode("utf-8", "surrogatepass")) for s in totals["source"]]
    totals = totals.sort_values("order")
    size = totals["source_size"].to_numpy(float)
    weight = np.array([w for w, _ in zip(cycle(weights), size)])
    rows = zip(totals["source"], totals["source_size"].tolist(), share_out(share * size.sum(), weight, most * size).tolist())
    return sized.sparkSession.createDataFrame([*rows], "source string, source_size long, target double")


def balanced_rates(sized: DataFrame, targets: DataFrame, most: int = MOST_COPIES, steps: int = 60) -> DataFrame:
    """``targets`` with the tilt of each source: its documents' rates are exp(tilt), ``most`` at most.

    Both tables have one row per source but ``sized``, which has one per document.
    """
    spark = sized.sparkSession
    known = targets.toPandas()
    sources, target = known["source"].tolist(), known["target"].to_numpy()
    tilt, low, high = np.zeros(len(target)), np.full(len(target), -60.0), np.full(len(target), np.inf)
    for _ in range(steps):
        tilts = spark.createDataFrame([*zip(range(len(sources)), sources, tilt.tolist())], "at int, of string, tilt double")
        rate = F.exp("tilt")
        sums = (sized.join(F.broadcast(tilts), F.col("source").eqNullSafe(F.col("of"))).groupBy("at")
                .agg(F.sum(F.col("size") * F.least(rate, F.lit(float(most)))).alias("taken"), F.sum(F.when(rate < most, F.col("size") * rate).otherwise(0)).alias("slope"))
                .toPandas().set_index("at").reindex(range(len(sources)), fill_value=0))
        taken, slope = sums["taken"].to_numpy(float), sums["slope"].to_numpy(float)
        wrong = np.abs(taken - target) > 1e-9 * np.maximum(target, 1)
        if not wrong.any():
            break
        low, high = np.where(taken < target, tilt, low), np.where(taken > target, tilt, high)
        step = tilt - np.divide(taken - target, slope, out=np.full(len(tilt), np.inf), where=slope > 0)
        step = np.minimum(step, np.log(most))  # higher tilts take no more
        tilt = np.where(wrong, np.where((step > low) & (step < high), step, (low + np.minimum(high, np.log(most))) / 2), tilt)
    return spark.createDataFrame([*zip(sources, known["source_size"].tolist(), target.tolist(), tilt.tolist())], "source string, source_size long, target double, tilt double")


def with_copies(sized: DataFrame, rates: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``sized`` (doc_id, source, size and more) with source_size, target and copies, the whole times to take each row."""
    of = rates.select(F.col("source").alias("of"), "source_size", "target", F.least(F.exp("tilt"), F.lit(float(most))).alias("rate"))
    rated = sized.join(F.broadcast(of), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    part = F.pmod(F.xxhash64("doc_id", "size"), F.expr(f"source_size div {_PART_WORDS} + 1"))

    def take(table: pa.Table) -> pa.Table:
        size, rate = table["size"].to_numpy(), table["rate"].to_numpy()
        ids = table["doc_id"].fill_null(0).to_numpy()
        copies, carry = np.floor(rate + 1e-9).astype(np.int64), 0.0
        order = np.lexsort((ids, -size))
        for i, n, rest in zip(order.tolist(), size[order].tolist(), np.maximum(rate - copies, 0)[order].tolist()):
            carry += rest * n
            if n and rest and 2 * carry >= n:
                copies[i] += 1
                carry -= n
        return table.drop_columns(["rate", "part"]).append_column("copies", pa.array(np.where(size > 0, copies, 0)))

    rated = rated.withColumn("part", part)
    return rated.groupBy("source", "part").applyInArrow(take, rated.drop("rate", "part").withColumn("copies", F.lit(0).cast("long")).schema)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them, with all their columns."""
    rows = documents.select("doc_id", "source", word_count("text").alias("size"), F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"))
    sizes = checkpointed(rows.select("source", "size"))
    copies = with_copies(rows, balanced_rates(sizes, source_targets(sizes)))
    return copies.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = checkpointed(documents.select("doc_id", "source", word_count("text").alias("size")))
    copies = with_copies(sizes, balanced_rates(sizes, source_targets(sizes)))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
