"""Packing documents into token sequences of one length by bounded-space best fit.

A document is its token ids and an end token.  One that is longer than a sequence is cut
into full pieces after a first one that takes what is left over, so that all but the
first fill a sequence alone.  The others go, in an order that a hash fixes, to the open
sequence with the least room that still holds them.  Open sequences are found by a bit set
of their free room; when there are too many, the fullest closes.

Only lengths and checksums are shuffled.  Each part of the corpus is packed on its own and
ends with a few sequences that are not full.  Null texts count as empty and still have
their end token; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tokenizing import token_ids, vocabulary

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
OPEN_SEQUENCES = 2048
#: So many pieces at a time are packed from long to short, so that short ones fill up what long ones leave.
_RUN_PIECES = 4096
#: Documents in a part that is packed on its own, on average.
_PART_ROWS = 100_000


def best_fit(lengths: list[int], capacity: int, most_open: int = OPEN_SEQUENCES) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there; an item goes to the fullest open bin that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free room
    rooms, opened, count = 0, 0, 0  # bit r is set if a bin with room r is open
    for i, length in enumerate(lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
            opened -= 1
        else:
            room, number = capacity, count
            count += 1
        bins[i], offsets[i] = number, capacity - room
        room -= length
        if room:
            free[room].append(number)
            rooms |= 1 << room
            opened += 1
            if opened > most_open:
                fullest = (rooms & -rooms).bit_length() - 1
                free[fullest].pop()
                opened -= 1
                if not free[fullest]:
                    rooms ^= 1 << fullest
    return bins, offsets


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 (of little-endian 32-bit ids) of every piece of a document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = token_ids(text.as_py(), ranks, end, added=True)
                first = len(ids) % capacity or capacity
                start = 0
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    rows.append((doc_id, piece, start, stop - start, crc32(ids[start:stop].astype("<u4").tobytes())))
                    start = stop
            columns = [*zip(*rows)] if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_sequences(documents: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """The pieces of all documents with the sequence_id and offset that each is packed at."""
    parts = documents.count() // _PART_ROWS + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(k, "ascending") for k in ("order", "doc_id", "piece", "ids_crc32")])
        run = np.arange(len(table)) // _RUN_PIECES
        table = table.take(np.lexsort((-table["length"].to_numpy(), run)))
        bins, offsets = best_fit(table["length"].to_pylist(), capacity)
        number = (table["part"].to_numpy().astype(np.int64) << 40) + bins
        return table.drop_columns(["order", "part"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offsets))

    pieces = token_pieces(documents, ranks, capacity, end).withColumn("order", F.xxhash64("doc_id", "piece", "ids_crc32"))
    return (pieces.withColumn("part", F.pmod("order", F.lit(parts)).cast("int")).groupBy("part")
            .applyInArrow(pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packed_sequences(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary())
