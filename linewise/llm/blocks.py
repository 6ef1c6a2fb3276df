"""Questions that blocks of documents put to each other: which of my keys do others hold too?

Documents are dealt into blocks of a few megabytes of text.  A block sends the 64-bit
keys it holds, once each and packed by bucket; a bucket counts how often
each key occurs and answers every block.  A block then works on its own text knowing
which parts of it occur elsewhere.  A key that very many documents hold reaches its
bucket once from each block at most, so no key makes a task large.

In a bucket a key has 32 bits.  Buckets grow in number with the text, so the share of
keys that look shared by accident (about one in 5,000) is the same at every size;
callers treat a shared key as a candidate only and check what they find.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and keys in a bucket, on average.
BLOCK_BYTES = 4 << 20
BUCKET_KEYS = 1 << 20

#: Null ids come after all others.
LAST_ID = 2**63 - 1
#: Added to the count of a key that stands in different things.
VARIED = 1 << 15


def text_size(documents: DataFrame) -> int:
    """Bytes of all texts."""
    return documents.select(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(documents: DataFrame, size: int) -> DataFrame:
    """(block, doc_id, text, rest) of documents that hold ``size`` bytes of text; rest has all other columns.

    Rows of one id share a block; rows without id are spread by their text.
    """
    count = size // BLOCK_BYTES + 1
    dealt = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    rest = [F.struct(*others).alias("rest")] if others else []
    return documents.select(F.pmod(dealt, F.lit(count)).cast("int").alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text", *rest)


def packed(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 32-bit value of each key in one number that sorts by bucket."""
    return ((keys >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (keys & np.uint64(0xFFFFFFFF))


def planes(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes before all second ones, so that those which hardly vary compress."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes | pa.Buffer, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def nested(rows: pa.Table, bucket: np.ndarray, block: int) -> pa.Table:
    """One row per bucket, with the block and a list of each column's values in the bucket."""
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    rows, ends = rows.take(order).combine_chunks(), pa.array(np.append(first, len(order)), pa.int32())
    lists = {k: pa.ListArray.from_arrays(ends, rows[k].combine_chunks() if len(order) else pa.array([], rows[k].type)) for k in rows.column_names}
    return pa.table({"bucket": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), block), pa.int32())} | lists)


def key_counts(blocks: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]], buckets: int) -> DataFrame:
    """(block, bucket, counts): for the sorted distinct keys of each block, how often each occurs in all blocks.

    ``keys_of`` gets a block's rows and returns its keys, repeats included, and for each
    occurrence a fingerprint of what it stands in, or None.  Counts above 32,767 are
    given as 32,767; ``VARIED`` is added where a key stands in different things.
    """
    def send(table: pa.Table) -> pa.Table:
        keys, inside = keys_of(table)
        keys = packed(keys, buckets)
        if inside is None:
            own, count = np.unique(keys, return_counts=True)
            variant = np.ones(len(own), np.uint32)
        else:
            inside = (inside >> np.uint64(32)).astype(np.uint32) | np.uint32(1)  # 0 is for several
            order = np.lexsort((inside, keys))
            keys, inside = keys[order], inside[order]
            own, first, count = np.unique(keys, return_index=True, return_counts=True)
            variant = np.where(inside[first] == inside[first + count - 1], inside[first], np.uint32(0)) if len(own) else inside
        ends = np.searchsorted(own, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        used = np.flatnonzero(np.diff(ends))
        columns = {"keys": own.astype(np.uint32), "times": np.minimum(count, 32767).astype(np.uint16)} | ({} if inside is None else {"variants": variant})
        return pa.table(
            {"bucket": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), table["block"][0].as_py()), pa.int32())}
            | {k: pa.array([columns[k][ends[i]:ends[i + 1]].tobytes() if k in columns else None for i in used], pa.binary()) for k in ("keys", "times", "variants")})

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint32) for x in table["keys"]]
        times = np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in table["times"]])
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.minimum(np.bincount(at, times), 32767).astype(np.uint16)
        if not table["variants"].null_count:
            variants = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table["variants"]])
            one = np.zeros(len(known), np.uint32)
            one[at] = variants
            varied = np.bincount(at, (variants == 0) | (variants != one[at])) > 0
            count |= np.where(varied, VARIED, 0).astype(np.uint16)
        count, ends = count[at], np.cumsum([0, *map(len, keys)])
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "counts": pa.array([count[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary()),
        })

    sent = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, keys binary, times binary, variants binary")
    return sent.groupBy("bucket").applyInArrow(answer, "block int, bucket int, counts binary")


def counts_of(keys: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The count of each of a block's keys, from the block's rows of ``key_counts``."""
    if not len(keys):
        return np.zeros(0, np.int64)
    _, at = np.unique(packed(keys, buckets), return_inverse=True)
    rows = answers.sort_by("bucket")["counts"]
    return np.concatenate([np.frombuffer(x.as_buffer(), np.uint16) for x in rows]).astype(np.int64)[at]
