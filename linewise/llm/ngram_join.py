"""Documents whose sets of word n-grams are alike, by a prefix-filtered similarity join.

Two documents link when the Jaccard similarity of their sets of five-word shingles
reaches a threshold.  Shingles are ordered from rare to frequent over the whole
corpus; two sets that are alike must then share a shingle among the first few of
each, so only those are joined.  Shingles that a single document holds take part in
the order but are never sent.  Length, positional and suffix filters drop pairs
before each remaining pair is verified once on the whole sets.

Equal sets are one node.  In the group of a prefix shingle every set is first compared
with one centre, the set with the fewest rare shingles, which is usually what the others
were copied from.  Sets that are in different components afterwards can only be alike if
they share a shingle that the centre lacks (or are smaller than it), so they are joined on
those, behind length, positional and suffix filters, and each pair is verified once on the
whole sets.  Of the shingles that the centre lacks only those count that others hold too, rare
ones first; sets that share too few for any partner, as pages with one boilerplate do, are
dropped before they are paired.  A group of near copies so costs about as many comparisons as
it has members, not their square, and no link that joins components is lost.

The result is components, not all links: two documents that others already connect are
not always compared, so neither all similar pairs nor a document's number of links can be had.

A document with fewer words than a shingle has its whole sequence of words as its only
shingle.  A null or wordless text has an empty set and links with nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm import blocks
from linewise.llm.arrow_text import Fingerprints, chunks, scramble, texts, windows, word_codes, words
from linewise.llm.components import components
from linewise.session import checkpointed, fresh_folder

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Shingles are counted in this many ranges of their fingerprints for the suffix filter.
_RANGES = 16
#: Sets are joined by bands of sizes that grow by this factor.
_BAND = 1.05


def _lowered(data: np.ndarray) -> np.ndarray:
    return data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)


def shingles(column: pa.ChunkedArray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of all texts, sorted in each, and where each text's begin."""
    data, offsets = texts(column)
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for i, j in chunks(offsets):
        part, own = _lowered(data[offsets[i]:offsets[j]]), offsets[i:j + 1] - offsets[i]
        spans = words(part, own)
        first = windows(spans.bounds, length)
        count = np.diff(spans.bounds)
        short = np.flatnonzero((count > 0) & (count < length))
        start = np.concatenate([first, spans.bounds[short]])
        end = np.concatenate([first + length, spans.bounds[short + 1]])
        text = np.searchsorted(spans.bounds, start, side="right") - 1
        codes = Fingerprints(word_codes(part, spans)).of(start, end)
        order = np.lexsort((codes, text))
        codes, text = codes[order], text[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
        found.append(codes[new])
        sizes.append(np.bincount(text[new], minlength=j - i))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


def shingle_sets(documents: DataFrame, size: int, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: its set's fingerprint and, where it may have a partner, the set itself.

    doc_id, node (fingerprint of the set; null if empty), n (its size), rare (shingles
    no other document holds), ranges (shingles in each range), prefix (position and
    shingle of those to join on) and items (the whole set).  The last four are null for
    documents without a shared shingle in their prefix, and for repeated sets of a block.
    """
    dealt = blocks.in_blocks(documents.select("doc_id", "text"), size)
    buckets = size // (6 * blocks.BUCKET_KEYS) + 1
    counts = blocks.key_counts(dealt, lambda table: (shingles(table["text"])[0], None), buckets)

    def sets(table: pa.Table, answers: pa.Table) -> pa.Table:
        items, bounds = shingles(table["text"])
        held = blocks.counts_of(items, answers, buckets)
        n = np.diff(bounds)
        mixed = np.append(np.uint64(0), np.cumsum(scramble(items), dtype=np.uint64))
        node = scramble(mixed[bounds[1:]] - mixed[bounds[:-1]] + n.astype(np.uint64)).view(np.int64)
        first = np.zeros(len(n), bool)
        first[np.unique(node, return_index=True)[1]] = True
        columns = {k: [] for k in ("rare", "ranges", "prefix", "items")}
        for k in range(len(n)):
            own, count = items[bounds[k]:bounds[k + 1]], held[bounds[k]:bounds[k + 1]]
            length = len(own) - -(-percent * len(own) // 100) + 1
            alone = int((count < 2).sum())
            if not len(own) or not first[k] or alone >= length:
                for x in columns.values():
                    x.append(None)
                continue
            order = np.lexsort((own, count))[:length]
            columns["rare"].append(alone)
            columns["ranges"].append(np.bincount((own >> np.uint64(60)).astype(np.int64), minlength=_RANGES).astype(np.int32))
            columns["prefix"].append([{"at": at, "shingle": x} for at, x in enumerate(own[order].view(np.int64).tolist()) if at >= alone])
            columns["items"].append(own.view(np.int64))
        return pa.table({
            "doc_id": table["doc_id"], "node": pa.array(node, mask=n == 0), "n": pa.array(n),
            "rare": pa.array(columns["rare"], pa.int32()), "ranges": pa.array(columns["ranges"], pa.list_(pa.int32())),
            "prefix": pa.array(columns["prefix"], pa.list_(pa.struct([("at", pa.int32()), ("shingle", pa.int64())]))),
            "items": pa.array(columns["items"], pa.list_(pa.int64())),
        })

    return dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        sets, "doc_id long, node long, n long, rare int, ranges array<int>, prefix array<struct<at: int, shingle: long>>, items array<long>")


def _alike(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m shingles with so many (or at most so many) in common are (or can be) alike."""
    return (100 + percent) * common >= percent * (n + m)


def _compared(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of nodes (a, b) with their sizes, ranges of a, common shingles, and those of a outside b."""
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("ranges").alias(f"ranges_{side}"), F.col("items").alias(f"items_{side}")), side)
    return pairs.select("a", "b", "n_a", "n_b", "ranges_a", F.size(F.array_intersect("items_a", "items_b")).alias("common"), F.array_except("items_a", "items_b").alias("outside"))


def _apart(stars: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that were compared with the same centre, are in different components and may be alike.

    Without a common shingle outside the centre, two sets share no more than either does
    with the centre.  So a pair needs such a shingle, or a set that the centre is too large for.
    """
    member = stars.join(labels.select(F.col("node").alias("a"), "component"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    groups = member.groupBy("b").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n_a").alias("least")).where("low < high").select("b", "least")
    member = checkpointed(member.join(groups, "b"))

    held = member.select("b", "a", "n_a", "ranges_a", "common", "component", F.explode("outside").alias("shingle"))
    shared = held.groupBy("b", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("times")).where("low < high").select("b", "shingle", "times")
    # Where a set's shared shingles are taken rare first, this many can be common from each one on.
    rare_last = Window.partitionBy("b", "a").orderBy(F.desc("times"), F.desc("shingle"))
    held = held.join(shared, ["b", "shingle"]).withColumn("reach", F.col("common") + F.row_number().over(rare_last))
    # Most sets end here: what they share is too little for any partner, be it of equal size or smaller.
    band = lambda size: F.floor(F.log(size) / math.log(_BAND)).cast("int")
    smaller = held.where(_alike(F.col("reach"), F.col("n_a"), F.col("n_a"), percent)).withColumn("band", band(F.col("n_a")))
    larger = held.withColumn("band", F.explode(F.sequence(band(F.ceil(percent * F.col("n_a") / 100)), band(F.col("n_a"))))).where(
        _alike(F.col("reach"), F.col("n_a"), F.floor(F.pow(F.lit(_BAND), F.col("band"))), percent))
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    differ = F.aggregate(F.zip_with(x("ranges_a"), y("ranges_a"), lambda i, j: F.abs(i - j)), F.lit(0), lambda s, i: s + i)
    positional = F.least(x("common"), y("common")) + F.least(x("reach") - x("common"), y("reach") - y("common"))
    by_shingle = smaller.alias("x").join(larger.alias("y"), ["b", "shingle", "band"]).where(
        (x("n_a") <= y("n_a")) & (x("component") != y("component")) & (100 * x("n_a") >= percent * y("n_a"))
        & _alike(positional, x("n_a"), y("n_a"), percent) & _alike((x("n_a") + y("n_a") - differ) / 2, x("n_a"), y("n_a"), percent))

    loose = member.where(~_alike(F.col("common"), F.col("n_a"), F.col("n_b"), percent) & _alike(F.col("common"), F.col("n_a"), F.col("least"), percent))
    by_size = loose.alias("x").join(member.alias("y"), "b").where((x("component") != y("component")) & _alike(F.least(x("common"), y("common")), x("n_a"), y("n_a"), percent))
    found = [pairs.select(F.least(x("a"), y("a")).alias("a"), F.greatest(x("a"), y("a")).alias("b")) for pairs in (by_shingle, by_size)]
    return found[0].union(found[1]).distinct()


def similar_components(sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(node, component) of the nodes in the rows of ``shingle_sets`` that link with another node."""
    items = checkpointed(sets.where("items is not null").dropDuplicates(["node"]))
    held = items.select("node", "n", "rare", F.explode("prefix.shingle").alias("shingle"))
    centre = held.groupBy("shingle").agg(F.min(F.struct("rare", "n", "node")).alias("c"), F.count("*").alias("members")).where("members > 1").select("shingle", F.col("c.node").alias("b"))
    pairs = held.join(centre, "shingle").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    alike = _alike(F.col("common"), F.col("n_a"), F.col("n_b"), percent)
    stars = checkpointed(_compared(pairs, items))
    links = stars.where(alike).select("a", "b")
    more = checkpointed(_compared(_apart(stars, components(links), percent), items).where(alike).select("a", "b"))
    return components(links.union(more))


def similar_documents(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that a chain of links reaches."""
    spark = documents.sparkSession
    path = fresh_folder(spark, "shingle-sets")
    shingle_sets(documents, blocks.text_size(documents), percent).write.parquet(path)
    sets = spark.read.parquet(path)
    smallest = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    nodes = checkpointed(smallest.join(similar_components(sets, percent), "node", "left").withColumn("component", F.coalesce("component", "node")))
    # Written first, so that adaptive execution can split the joins where one component or set has very many rows.
    ids = checkpointed(nodes.groupBy("component").agg(F.min("first").alias("component_id")))
    named = checkpointed(nodes.join(ids, "component").select("node", "component_id"))
    return sets.select("doc_id", F.col("n").alias("n_shingles"), "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_similar(documents: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``documents`` without those that a chain of links joins to one with a smaller id.

    Documents without words stay, and so do rows without id.  Repeated rows of a kept id stay.
    """
    dropped = similar_documents(documents, percent).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select([F.col(f"`{c}`") for c in documents.columns])


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
