"""Approximate nearest neighbours by largest inner product, over graphs of shards.

Vectors are dealt into shards by length, and at random among those of nearly the same
length.  Within a shard the vectors nearest in direction have, but for a little, the largest inner
products, so each shard builds one graph of directions.  Beam searches look for every query in
all shards; what they find is scored again by inner product in double precision, and the best of all
shards' answers are the result.  Lengths may differ by any factor, and directions are found from
scaled numbers, so very large and very small ones don't overflow.

Equal vectors are one point, which keeps as many of its smallest ids as an answer can
use.  Vectors that are null, zero, or hold a null or a number that isn't finite take no part as
queries or answers, and neither do rows without id.  Vectors with different numbers of
components have no inner product and are searched apart.  Repeated rows of one id and vector
count once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linewise.llm import proximity_graph
from linewise.session import checkpointed

NEAREST = 20
SEARCH_BEAM = 200
#: Vectors in a shard, queries that are searched together, and copies that one task sorts, on average.
SHARD_ROWS = 16_384
QUERY_ROWS = 65_536
#: How much longer the longest vector of a shard is than its shortest, at most.
LENGTH_RATIO = 1.15
_COPIES = 10_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that take part."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite & F.exists("embedding", lambda x: x != 0))


def _classed(points: DataFrame) -> DataFrame:
    """``points`` with their width and ``length``, a number that vectors of nearly the same length share.

    The length is found from the largest entry, which may be any.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / F.col("largest")) * (x / F.col("largest")))
    number = F.round((F.log("largest") + F.log(square) / 2) / math.log(LENGTH_RATIO)).cast("int")
    largest = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    return points.withColumn("largest", largest).withColumns({"width": F.size("embedding"), "length": number}).drop("largest")


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in single precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def distinct_points(vectors: DataFrame, keep: int) -> DataFrame:
    """embedding and vec_ids, the ``keep`` smallest ids that have it; each step sorts a bounded number of ids."""
    parts = vectors.count() // _COPIES + 1
    smallest = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, keep)
    first = vectors.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).agg(smallest(F.collect_list("vec_id")).alias("ids"))
    return first.groupBy("embedding").agg(smallest(F.flatten(F.collect_list("ids"))).alias("vec_ids"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, beam: int = SEARCH_BEAM) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for each query but itself."""
    classed = checkpointed(_classed(distinct_points(vectors, k + 1)))
    shard = ("width", "length", "part")
    blocks = queries.count() // QUERY_ROWS + 1

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")
        edges = proximity_graph.build(_directions(_matrix(table["embedding"])))
        return pa.table({
            **{name: table[name] for name in shard}, "at": np.arange(len(table)), "embedding": table["embedding"].cast(pa.list_(pa.float64())),
            "vec_ids": table["vec_ids"].cast(pa.list_(pa.int64())), "edges": pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))})

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(table) or not len(asked):
            return pa.table({name: pa.array([], kind) for name, kind in (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64()))})
        table = table.sort_by("at")
        vectors, wanted = _matrix(table["embedding"]), _matrix(asked["embedding"])
        ids = table["vec_ids"].combine_chunks()
        ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        ids = ids.flatten().to_numpy()
        small, edges = _directions(vectors), _matrix(table["edges"]).astype(np.int64)
        found = []
        for low in range(0, len(wanted), 512):
            some = wanted[low:low + 512]
            point, _ = proximity_graph.beam_search(small, edges, _directions(some), beam)
            exact = np.where(point >= 0, np.einsum("qd,qkd->qk", some, vectors[point]), -np.inf)
            for query, own, score in zip(asked["vec_id"].to_numpy()[low:low + 512].tolist(), point, exact):
                best = np.argsort(-score, kind="stable")[:k + 1]
                least = score[best[-1]]
                best = np.flatnonzero((score >= least) & (own >= 0))
                held = ends[own[best] + 1] - ends[own[best]]
                answer = np.concatenate([ids[ends[p]:ends[p + 1]] for p in own[best]])
                value = np.repeat(score[best], held)
                order = np.lexsort((answer, -value))
                order = order[answer[order] != query][:k]
                found.append((np.full(len(order), query), answer[order], value[order]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    sizes = classed.groupBy("width", "length").agg((F.floor(F.count(F.lit(1)) / SHARD_ROWS) + 1).cast("int").alias("parts"))
    # a few thousand lengths at most fit in double precision, and one row for each shard: both may go to every task
    sizes = checkpointed(sizes)
    dealt = classed.join(F.broadcast(sizes), ["width", "length"]).withColumn("part", F.pmod(F.xxhash64("embedding"), F.col("parts")).cast("int"))
    shards = F.broadcast(sizes.select("width", "length", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    graphs = checkpointed(dealt.select(*shard, F.xxhash64("embedding", F.lit(1)).alias("order"), "embedding", "vec_ids").groupBy(*shard).applyInArrow(
        build, "width int, length int, part int, at long, embedding array<double>, vec_ids array<long>, edges array<int>"))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (queries.dropDuplicates(["vec_id", "embedding"]).withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "width": F.size("embedding")})
             .join(shards, "width"))
    answers = graphs.groupBy(*shard, "block").cogroup(asked.groupBy(*shard, "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every one whose id is divisible by 20."""
    vectors = usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
