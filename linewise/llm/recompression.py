"""Removal of word sequences that a document with a smaller id holds too, by recompression.

Recompression shortens texts in rounds.  In each round a run of one symbol becomes a
symbol, and so does each pair of neighbours of which the first is in the left half of all
symbols and the second in the right half.  Symbols are named by fingerprints of the words
they stand for, and the halves by a bit of the name, so every task gives equal runs and
pairs equal names without asking.  Where two documents share a passage they so have the
same symbols inside it, however it is placed.

After two rounds a symbol spans up to four words, and three words on each side settle where
it begins and ends.  Every window of 13 words thus holds a symbol that depends on the
window alone.  Spark compares these symbols over all blocks of documents first; only
windows around a symbol that several documents share are then compared themselves.
Windows with an immediate repetition, whose runs may reach outside, stand for themselves.

Null texts have no words.  Rows of one id don't take words from each other, and neither do
rows without id, which count as last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import blocks
from linewise.llm.arrow_text import Fingerprints, chunks, covered, scramble, texts, windows, word_codes, words

WINDOW_WORDS = 13
#: Words on each side that settle a symbol of the second round, and the most words it spans.
_MARGIN = 3
_MOST_WORDS = 4
_SHARE = 4 << 20  # bytes of text for each bucket of windows
_NONE = np.uint64(2**64 - 1)


def compress(starts: np.ndarray, names: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Where symbols begin after one more round; ``fresh`` marks those that begin a text."""
    if not len(starts):
        return starts
    run = fresh.copy()
    run[0] = True
    run[1:] |= names[1:] != names[:-1]
    starts, side, fresh = starts[run], scramble(names[run]) >> np.uint64(63), fresh[run]
    joined = np.zeros(len(starts), bool)
    joined[1:] = (side[:-1] == 0) & (side[1:] == 1) & ~fresh[1:]
    return starts[~joined]


def window_symbols(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows within a text: first word, fingerprint, and fingerprint of the symbol that stands for it."""
    n = len(codes)
    first = windows(bounds, WINDOW_WORDS)
    prints = Fingerprints(codes)
    own = prints.of(first, first + WINDOW_WORDS)
    fresh = np.zeros(n + 1, bool)
    fresh[bounds] = True
    starts = np.arange(n)
    for _ in range(2):
        starts = compress(starts, prints.of(starts, np.append(starts[1:], n)), fresh[starts])
    ends = np.append(starts[1:], n)
    low, high = starts - _MARGIN, ends + _MARGIN
    text_end = np.append(np.repeat(bounds[1:], np.diff(bounds)), n)
    usable = (low >= 0) & (ends - starts <= _MOST_WORDS)
    low, high = low[usable], high[usable]
    usable = high <= text_end[low]
    low, high = low[usable], high[usable]
    key, best = prints.of(low, high), np.full(n, _NONE)
    for back in range(WINDOW_WORDS - 2 * _MARGIN):
        at = low - back
        fits = (at >= 0) & (high <= at + WINDOW_WORDS)
        best[at[fits]] = np.minimum(best[at[fits]], key[fits])

    again = np.zeros(n, np.int64)  # a word, or two, repeated at once
    again[:-1] += codes[1:] == codes[:-1]
    pairs = np.zeros(n, np.int64)
    pairs[:-3] = (codes[2:-1] == codes[:-3]) & (codes[3:] == codes[1:-2])
    ones, twos = np.append(0, np.cumsum(again)), np.append(0, np.cumsum(pairs))
    repeats = (ones[first + WINDOW_WORDS - 1] > ones[first]) | (twos[first + WINDOW_WORDS - 3] > twos[first])
    best = best[first]
    return first, own, np.where(repeats | (best == _NONE), own, best)


def _windows(column: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Of all windows of a block: text, first word in the block, fingerprint and symbol; and the words' bounds."""
    data, offsets = texts(column)
    parts, bounds = [], [np.zeros(1, np.int64)]
    for i, j in chunks(offsets):
        part = data[offsets[i]:offsets[j]]
        found = words(part, offsets[i:j + 1] - offsets[i])
        first, own, symbol = window_symbols(word_codes(part, found), found.bounds)
        parts.append((np.searchsorted(found.bounds, first, side="right") - 1 + i, first + bounds[-1][-1], own, symbol))
        bounds.append(found.bounds[1:] + bounds[-1][-1])
    if not parts:
        return (*(np.zeros(0, k) for k in (np.int64, np.int64, np.uint64, np.uint64)), bounds[0])
    return (*map(np.concatenate, zip(*parts)), np.concatenate(bounds))


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(blocks.LAST_ID).to_numpy()


def _first_holders(own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct fingerprints, the smallest id that holds each, and which each row has."""
    known, at = np.unique(own, return_inverse=True)
    holder = np.full(len(known), blocks.LAST_ID)
    np.minimum.at(holder, at, ids)
    return known, holder, at


def repeated_windows(dealt: DataFrame, size: int) -> DataFrame:
    """(block, windows): fingerprints of each block's windows that a smaller id in another block holds too."""
    buckets = size // (20 * blocks.BUCKET_KEYS) + 1
    shares = size // _SHARE + 1

    def symbols(table: pa.Table) -> tuple[np.ndarray, None]:
        text, _, _, symbol, _ = _windows(table["text"])
        order = np.lexsort((symbol, text))
        text, symbol = text[order], symbol[order]
        new = np.ones(len(order), bool)
        new[1:] = (text[1:] != text[:-1]) | (symbol[1:] != symbol[:-1])
        return symbol[new], None

    def shared(table: pa.Table, answers: pa.Table) -> pa.Table:
        text, _, own, symbol, _ = _windows(table["text"])
        distinct, at = np.unique(symbol, return_inverse=True)
        chosen = blocks.counts_of(distinct, answers, buckets)[at] > 1
        known, holder, _ = _first_holders(own[chosen], _ids(table)[text[chosen]])
        share = (known % np.uint64(shares)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        ends = np.searchsorted(share[order], np.arange(shares + 1))
        used = np.flatnonzero(np.diff(ends))
        return pa.table({
            "bucket": pa.array(used, pa.int32()), "block": pa.array(np.full(len(used), table["block"][0].as_py() if len(table) else 0), pa.int32()),
            "windows": pa.array([blocks.planes(known[order[ends[i]:ends[i + 1]]]) for i in used], pa.binary()),
            "holders": pa.array([blocks.planes(holder[order[ends[i]:ends[i + 1]]]) for i in used], pa.binary()),
        })

    def judge(table: pa.Table) -> pa.Table:
        own = [blocks.from_planes(x.as_buffer(), np.uint64) for x in table["windows"]]
        ids = np.concatenate([blocks.from_planes(x.as_buffer(), np.int64) for x in table["holders"]])
        _, holder, at = _first_holders(np.concatenate(own), ids)
        late, ends = holder[at] < ids, np.cumsum([0, *map(len, own)])
        return pa.table({"block": table["block"], "windows": pa.array([blocks.planes(x[late[i:j]]) for x, i, j in zip(own, ends, ends[1:])], pa.binary())})

    counts = blocks.key_counts(dealt, symbols, buckets)
    return (dealt.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(shared, "bucket int, block int, windows binary, holders binary")
            .groupBy("bucket").applyInArrow(judge, "block int, windows binary"))


def without_shared_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the words left joined by single spaces, of every document."""
    size = blocks.text_size(documents)
    dealt = blocks.in_blocks(documents.select("doc_id", "text"), size)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        text, first, own, _, bounds = _windows(table["text"])
        ids = _ids(table)[text]
        known, holder, at = _first_holders(own, ids)
        elsewhere = np.concatenate([np.zeros(0, np.uint64), *(blocks.from_planes(x.as_buffer(), np.uint64) for x in answers["windows"])])
        late = np.isin(known, elsewhere)[at] | (holder[at] < ids)
        gone = covered(first[late], WINDOW_WORDS, int(bounds[-1]))
        data, offsets = texts(table["text"])
        found = words(data, offsets)
        # a kept word takes along the byte after it, as a space, unless it is its text's last one
        kept = np.flatnonzero(~gone)
        of = found.text[kept]
        last = np.append(of[1:] != of[:-1], True) if len(of) else np.zeros(0, bool)
        length = found.end[kept] - found.start[kept] + ~last
        ends = np.append(0, np.cumsum(length))
        source = np.repeat(found.start[kept] - ends[:-1], length) + np.arange(ends[-1])
        joined = np.append(data, np.uint8(32))[source]
        joined[ends[1:][~last] - 1] = 32
        cuts = ends[np.searchsorted(of, np.arange(len(table) + 1))]
        texts_left = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(cuts), pa.py_buffer(joined))
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(bounds), "n_removed": np.diff(np.append(0, np.cumsum(gone))[bounds]), "kept": texts_left.cast(pa.string())})

    return (dealt.groupBy("block").cogroup(repeated_windows(dealt, size).groupBy("block"))
            .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))


def shared_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without word sequences that a document with a smaller id has."""
    cleaned = without_shared_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
