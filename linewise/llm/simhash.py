"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of its
3-word shingles.  Fingerprints at most 3 bits apart have at least 5 of their 8 bytes in
common, and so 3 within the first or the last four bytes.  An inverted index therefore has
one list for each three positions in a half and the bytes there.  Within a list, each pair's
equal positional bytes are counted, pairs with fewer than 5 are dropped, and the bits of the
others compared.  Lists return a spanning forest of their links, never all pairs.

A list that is very long is split by two more of the other five positions, because that is
how many more bytes a link needs there.  All that differs then are three bytes, so at most
2^24 fingerprints meet, and each looks up those few bits away instead of comparing all.

Null texts and texts without words have fingerprint zero and are linked like others.
Repeated rows each give a row.  Rows without id are fingerprinted and linked too, but no
component is named after them; one that has no other rows has a null name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import arrow_text
from linewise.llm.components import components
from linewise.operators.joins import hot_keys, salted_join
from linewise.session import checkpointed

SHINGLE_WORDS = 3
HASH_SEED = 42
MOST_BITS = 3
LEAST_BYTES = 8 - MOST_BITS
#: Fingerprints in a list beyond which it is split, and keys that share a task, on average.
LONG_LIST = 1024
BUCKET_KEYS = 1 << 18

#: Positions, counted from the lowest byte, of the lists that every linked pair shares one of.
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]
_AT_ONCE = 1 << 18


def _spaced(data: np.ndarray, found: arrow_text.Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words' bytes in lower case with one space after each, and where each word begins and ends."""
    solid = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~arrow_text.IS_SPACE[data], out=solid[1:])
    number = np.arange(len(found.start))
    start, end = solid[found.start] + number, solid[found.end] + number
    text = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    kept = np.ones(len(text), bool)
    kept[end] = False
    text[kept] = data[~arrow_text.IS_SPACE[data]]
    text[(text >= 65) & (text <= 90)] += 32
    return text.tobytes(), start, end


def fingerprints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The fingerprint of each text, as unsigned integers."""
    data, offsets = arrow_text.texts(column)
    result = np.zeros(len(offsets) - 1, np.uint64)
    for first, last in arrow_text.chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        found = arrow_text.words(part, offsets[first:last + 1] - offsets[first])
        text, start, end = _spaced(part, found)
        counts = np.diff(found.bounds)
        shingles = np.where(counts, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
        bounds = np.append(0, np.cumsum(shingles))
        owner = np.repeat(np.arange(last - first), shingles)
        begin = np.arange(bounds[-1]) - bounds[owner] + found.bounds[owner]
        finish = np.minimum(begin + SHINGLE_WORDS, found.bounds[owner + 1]) - 1
        ones = np.zeros((last - first, 64), np.int64)
        for low in range(0, len(begin), _AT_ONCE):
            some = slice(low, low + _AT_ONCE)
            hashes = np.fromiter(
                (xxhash.xxh64_intdigest(text[a:b], HASH_SEED) for a, b in zip(start[begin[some]].tolist(), end[finish[some]].tolist())), np.uint64)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            texts, at = np.unique(owner[some], return_index=True)
            ones[texts] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
        majority = 2 * ones > shingles[:, None]
        result[first:last] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def fingerprinted(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer with the same bits) of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fingerprints(batch["text"]).view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, fingerprint long")


class _Forest:
    """Items joined into groups, edge by edge, whose root is the smallest member."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.up[a], self.up[b]
            apart = a != b
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            np.minimum.at(self.up, high, low)
            while True:
                higher = self.up[self.up]
                if (higher == self.up).all():
                    break
                self.up = higher
            a, b = low, high


def _compared(lists: np.ndarray, prints: np.ndarray, forest: _Forest) -> None:
    """Join linked fingerprints of the same list; ``lists`` is sorted."""
    parts = prints.view(np.uint8).reshape(-1, 8).T.copy()
    here, step, left, right, held = np.arange(len(lists)), 1, [], [], 0
    while True:
        here = here[here + step < len(lists)]
        here = here[lists[here] == lists[here + step]]
        if len(here):
            shared = sum((part[here] == part[here + step]).astype(np.uint8) for part in parts)
            near = here[shared >= LEAST_BYTES]
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= MOST_BITS]
            left.append(near)
            right.append(near + step)
            held += len(near)
        if held > _AT_ONCE or not len(here):
            if held:
                forest.join(np.concatenate(left), np.concatenate(right))
            left, right, held = [], [], 0
        if not len(here):
            return
        step += 1


def _looked_up(prints: np.ndarray, forest: _Forest) -> None:
    """Join linked fingerprints of one list, in which few bits vary, by looking up all that each could link to."""
    varied = np.bitwise_or.reduce(prints ^ prints[0])
    order = np.argsort(prints)
    known = prints[order]
    places = [np.uint64(1 << k) for k in range(64) if int(varied) >> k & 1]
    for bits in range(1, MOST_BITS + 1):
        for mask in combinations(places, bits):
            other = prints ^ np.bitwise_or.reduce(np.array(mask, np.uint64))
            at = np.minimum(np.searchsorted(known, other), len(known) - 1)
            hit = np.flatnonzero((known[at] == other) & (other > prints))
            forest.join(hit, order[at[hit]])


def _list_links(table: pa.Table) -> pa.Table:
    """Links (a, b) that connect all linked fingerprints of each of some lists."""
    lists, prints = table["list"].to_numpy(), table["fingerprint"].to_numpy()
    order = np.lexsort((prints, lists))
    lists, prints = lists[order], prints[order].view(np.uint64)
    _, first, count = np.unique(lists, return_index=True, return_counts=True)
    long = count > LONG_LIST
    usual = np.flatnonzero(np.repeat(~long & (count > 1), count))
    up = np.arange(len(lists))
    for some in [usual, *(np.arange(low, low + n) for low, n in zip(first[long], count[long]))]:
        forest = _Forest(len(some))
        if some is usual:
            _compared(lists[some], prints[some], forest)
        else:
            _looked_up(prints[some], forest)
        up[some] = some[forest.up]
    below = np.flatnonzero(up != np.arange(len(lists)))
    return pa.table({"a": prints[up[below]].view(np.int64), "b": prints[below].view(np.int64)})


def _bytes_at(positions: tuple[int, ...]) -> Column:
    mask = sum(255 << 8 * p for p in positions)
    return F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values, enough to connect all that are linked."""
    spark = prints.sparkSession
    buckets = len(TRIPLES) * prints.count() // BUCKET_KEYS + 1
    lists = prints.select("fingerprint", F.posexplode(F.array(*map(_bytes_at, TRIPLES))).alias("triple", "shared"))
    lists = lists.withColumn("list", F.xxhash64("triple", "shared"))
    long = checkpointed(lists.groupBy("list").count().where(F.col("count") > LONG_LIST).select("list"))

    def searched(found: DataFrame, times: int = 1) -> DataFrame:
        bucket = F.pmod(F.col("list"), F.lit(buckets * times)).alias("bucket")
        return found.select(bucket, "list", "fingerprint").groupBy("bucket").applyInArrow(lambda table: _list_links(table), "a long, b long")

    if long.isEmpty():
        return searched(lists)
    split = lists.join(long, "list", "left_semi")
    pairs = [F.array(*[_bytes_at((*triple, *two)) for two in combinations(sorted({*range(8)} - {*triple}), 2)]) for triple in TRIPLES]
    split = split.select("fingerprint", "triple", F.posexplode(F.get(F.array(*pairs), F.col("triple"))).alias("two", "more"))
    return searched(lists.join(long, "list", "left_anti")).union(searched(split.withColumn("list", F.xxhash64("triple", "two", "more")), times=10))


def linked(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable by links."""
    rows = checkpointed(fingerprinted(documents))
    smallest = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = components(links(smallest.select("fingerprint")))
    named = smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.select("component", F.col("fingerprint").alias("print")).join(least, "component").select("print", "component_id")
    joined = salted_join(rows, names, "fingerprint", "print", hot_keys(rows, "fingerprint"))
    return joined.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return linked(spark.read.parquet(f"{tables_dir}/documents.parquet"))
