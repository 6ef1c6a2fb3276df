"""Removal of long byte strings that occurred before, found with suffix arrays.

Every byte covered by a 100-byte string that also starts earlier (in a document with a
smaller id, or further left in the same one) is removed.  The corpus never has to be in
one suffix array:

1. Each 100-byte window has an anchor, the leftmost of its 50-byte strings with the
   smallest fingerprint.  Equal windows have equal anchors, so windows can only repeat
   where anchors do.  Neighbouring windows with one anchor form a context.
2. Blocks of documents ask how often their anchors occur, and whether always in the same
   context.  A context that occurs only whole needs no sorting: all its windows
   repeat those of its first holder.
3. Contexts that share an anchor but differ meet in a bucket.  The bucket's suffix array
   has all occurrences of a window next to each other, and all but the first go.
   Suffixes are sorted at the starts of words only; a window that begins inside a word is
   found by the word's rest and the suffix after it.
4. An anchor with very many occurrences could have more differing contexts than one bucket
   holds.  Those are split into their windows, which meet by their own fingerprints, and a
   block sends only the first place of each.

Null texts count as empty.  Rows of one id are ordered by text; rows without id come
last, in an order that their texts fix.  An exact copy of such a row is removed as well.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm import blocks
from linewise.llm.arrow_text import BYTE_CODES, CHUNK_BYTES, IS_SPACE, Fingerprints, covered, scramble, texts
from linewise.llm.suffix_array import suffix_array

REPEAT_BYTES = 100
_ANCHOR_BYTES = 50
_SHARE = 4 << 20  # bytes of text for each bucket of contexts
#: Occurrences from which an anchor's differing contexts are split, and the mask that says so.
MANY_CONTEXTS = 8192
_SPLIT = 1 << 63


class Contexts(NamedTuple):
    """Runs of neighbouring windows with one anchor: where they start, how many, and fingerprints."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def contexts(data: np.ndarray, offsets: np.ndarray) -> Contexts:
    found = []
    last = np.maximum(offsets[1:] - REPEAT_BYTES + 1, offsets[:-1])
    cut = np.zeros(len(data) + 1, np.int64)
    np.add.at(cut, last, 1)
    np.add.at(cut, offsets[1:], -1)
    whole = np.cumsum(cut)[:-1] == 0  # windows from here end in the same text
    for low in range(0, len(data) - REPEAT_BYTES + 1, CHUNK_BYTES):
        high = min(low + CHUNK_BYTES, len(data) - REPEAT_BYTES + 1)
        prints = Fingerprints(BYTE_CODES[data[low:high + REPEAT_BYTES - 1]])
        at = np.arange(len(prints.sums) - _ANCHOR_BYTES)
        grams = prints.of(at, at + _ANCHOR_BYTES)
        best = _smallest(grams & ~np.uint64(2 * CHUNK_BYTES - 1) | at.astype(np.uint64), REPEAT_BYTES - _ANCHOR_BYTES + 1)
        valid = whole[low:high]
        new = valid.copy()
        new[1:] &= (best[1:] != best[:-1]) | ~valid[:-1]
        start = np.flatnonzero(new)
        stops = np.append(np.flatnonzero(new | ~valid), high - low)
        end = stops[np.searchsorted(stops, start, side="right")]
        anchor = grams[(best[start] & np.uint64(2 * CHUNK_BYTES - 1)).astype(np.int64)]
        found.append(Contexts(start + low, end - start, anchor, prints.of(start, end + REPEAT_BYTES - 1)))
    if not found:
        return Contexts(*(np.zeros(0, k) for k in (np.int64, np.int64, np.uint64, np.uint64)))
    return Contexts(*map(np.concatenate, zip(*found)))


def repeated_windows(column: pa.Array, count: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For windows at the first ``count[i]`` bytes of each text i: whether an equal one has a smaller place.

    The place of window k of text i is ``order[i] + k``.  Windows are listed text by text.
    """
    data, offsets = texts(column)
    joined = np.insert(data, offsets[1:], 0)
    starts = offsets[:-1] + np.arange(len(count))
    breaks = np.flatnonzero(IS_SPACE[joined] | (joined == 0)) + 1
    word_start = np.append(0, breaks[:-1])
    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(breaks), [None, pa.py_buffer(np.append(0, breaks)), pa.py_buffer(joined)]).dictionary_encode()
    rank = np.empty(len(tokens.dictionary), np.int64)
    rank[pc.array_sort_indices(tokens.dictionary).to_numpy()] = np.arange(len(rank))
    suffixes = suffix_array(rank[tokens.indices.to_numpy()])
    place = np.empty(len(suffixes), np.int64)
    place[suffixes] = np.arange(len(suffixes))

    prints = Fingerprints(BYTE_CODES[joined])
    one, other = word_start[suffixes[:-1]], word_start[suffixes[1:]]
    common, room = np.zeros(len(one), np.int64), len(joined) - np.maximum(one, other)
    for step in (64, 32, 16, 8, 4, 2, 1):
        more = np.minimum(common + step, room)
        common = np.where(prints.of(one, one + more) == prints.of(other, other + more), more, common)

    window = np.repeat(starts - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    next_word = np.searchsorted(word_start, window, side="right")  # whether a word starts at the window itself shows only outside it
    rest = np.minimum(np.append(word_start, len(joined) + REPEAT_BYTES)[next_word] - window, REPEAT_BYTES)
    key = scramble(prints.of(window, window + rest) + rest.astype(np.uint64))
    for length in np.unique(rest[rest < REPEAT_BYTES]):
        group = np.append(0, np.cumsum(common < REPEAT_BYTES - length))
        chosen = np.flatnonzero(rest == length)
        key[chosen] ^= scramble(group[place[next_word[chosen]]].astype(np.uint64) + np.uint64(1))
    position = np.repeat(order - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    by = np.lexsort((position, key))
    again = np.zeros(len(by), bool)
    again[by[1:]] = key[by[1:]] == key[by[:-1]]
    return again


def _row_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Of each row of a block its id and what orders rows of one id."""
    ids = table["doc_id"].fill_null(blocks.LAST_ID).to_numpy()
    tie = np.zeros(len(ids), np.int64)
    named, at, times = np.unique(ids, return_inverse=True, return_counts=True)
    for i in np.flatnonzero((times[at] > 1) | (ids == blocks.LAST_ID)):
        tie[i] = int.from_bytes(hashlib.sha256((table["text"][i].as_py() or "").encode()).digest()[:7]) << 7
    for i in np.flatnonzero(times > 1):
        rows = np.flatnonzero(at == i)
        rows = rows[np.argsort(tie[rows], kind="stable")]
        same = np.append(0, np.diff(tie[rows]) == 0)
        tie[rows] += np.arange(len(rows)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))
    return ids, tie


def _single_windows(data: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the windows of contexts, one context after the other: the context, the window's number in it and its fingerprint."""
    size = count + REPEAT_BYTES - 1
    before = np.cumsum(size) - size
    prints = Fingerprints(BYTE_CODES[data[np.repeat(start - before, size) + np.arange(size.sum())]])
    context = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
    at = before[context] + number
    return context, number, prints.of(at, at + REPEAT_BYTES)


def _bits(flags: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The flags of each context's windows as the bits of one number."""
    first = np.append(0, np.cumsum(count)[:-1])
    bit = np.arange(len(flags)) - np.repeat(first, count)
    return np.bitwise_or.reduceat(np.where(flags, np.uint64(1) << bit.astype(np.uint64), np.uint64(0)), first)


def _judge(table: pa.Table) -> pa.Table:
    """For one bucket: which windows of the contexts of each block repeat an earlier one."""
    rows = {k: table[k].combine_chunks().flatten() for k in ("content", "windows", "doc_id", "tie", "start", "text")}
    block = np.repeat(table["block"].to_numpy(), pc.list_value_length(table["content"]).to_numpy())
    split = rows["windows"].to_numpy() == 0
    marks = pa.table({"content": rows["content"].filter(pa.array(split)), "mask": np.full(split.sum(), _SPLIT, np.uint64).view(np.int64)})
    marked, block = block[split], block[~split]
    rows = {k: column.filter(pa.array(~split)) for k, column in rows.items()}
    content, count, ids, tie, start = (rows[k].to_numpy() for k in ("content", "windows", "doc_id", "tie", "start"))
    order = np.lexsort((start, tie, ids))
    _, first = np.unique(content[order], return_index=True)
    first = order[first]
    mask = np.full(len(content), (1 << 64) - 1, np.uint64)
    mask[first] = 0
    varied = first[rows["text"].take(first).is_valid().to_numpy(zero_copy_only=False)]
    if len(varied):
        new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(tie[order]) != 0))
        document = np.empty(len(order), np.int64)
        document[order] = np.cumsum(new)
        again = repeated_windows(rows["text"].take(varied), count[varied], (document[varied] << 32) + start[varied])
        mask[varied] = _bits(again, count[varied])
    hit = np.flatnonzero(mask)
    found = pa.concat_tables([pa.table({"content": content[hit], "mask": mask[hit].view(np.int64)}), marks])
    return blocks.nested(found, np.append(block[hit], marked), 0).rename_columns(["block", "bucket", "content", "mask"]).select(["block", "content", "mask"])


def shared_contexts(dealt: DataFrame, size: int) -> DataFrame:
    """What blocks send to each bucket: contexts, and windows of split ones, whose anchors occur more than once."""
    buckets = size // (20 * blocks.BUCKET_KEYS) + 1
    shares = size // _SHARE + 1
    least = blocks.VARIED + MANY_CONTEXTS

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = contexts(*texts(table["text"]))
        return found.anchor, found.content

    def shared(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = texts(table["text"])
        found = contexts(data, offsets)
        times = blocks.counts_of(found.anchor, answers, buckets)
        ids, tie = _row_order(table)
        row = np.searchsorted(offsets, found.start, side="right") - 1
        start = found.start - offsets[row]
        order = np.lexsort((start, tie[row], ids[row]))
        order = order[times[order] > 1]
        keep = np.sort(order[np.unique(found.content[order], return_index=True)[1]])
        many = times[keep] >= least
        split, keep = keep[many], keep[~many]
        raw = data.tobytes()
        text = [raw[i:i + n + REPEAT_BYTES - 1] if k >= blocks.VARIED else None for i, n, k in zip(found.start[keep], found.windows[keep], times[keep])]
        rows = pa.table({
            "content": found.content[keep].view(np.int64), "windows": found.windows[keep].astype(np.int32), "doc_id": ids[row[keep]],
            "tie": tie[row[keep]], "start": start[keep], "text": pa.array(text, pa.binary())})
        meet = found.anchor[keep]
        if len(split):
            context, number, prints = _single_windows(data, found.start[split], found.windows[split])
            place, document = start[split][context] + number, row[split][context]
            order = np.lexsort((place, tie[document], ids[document]))
            first = order[np.unique(prints[order], return_index=True)[1]]
            # Contexts without windows tell the block later which ones were split.
            content = np.append(prints[first], found.content[split])
            document = np.append(document[first], row[split])
            rows = pa.concat_tables([rows, pa.table({
                "content": content.view(np.int64), "windows": np.repeat(np.array([1, 0], np.int32), [len(first), len(split)]), "doc_id": ids[document],
                "tie": tie[document], "start": np.append(place[first], start[split]), "text": pa.nulls(len(content), pa.binary())})])
            meet = np.append(meet, content)
        return blocks.nested(rows, (meet % np.uint64(shares)).astype(np.int64), table["block"][0].as_py() if len(table) else 0)

    counts = blocks.key_counts(dealt, anchors, buckets)
    return (dealt.groupBy("block").cogroup(counts.groupBy("block"))
            .applyInArrow(shared, "bucket int, block int, content array<long>, windows array<int>, doc_id array<long>, tie array<long>, start array<long>, text array<binary>"))


def repeated_bytes(dealt: DataFrame, size: int) -> DataFrame:
    """(block, content, mask): the contexts of each block with windows to remove."""
    return shared_contexts(dealt, size).groupBy("bucket").applyInArrow(_judge, "block int, content array<long>, mask array<long>")


def _removed(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes and bounds of a block's texts, and which bytes go."""
    data, offsets = texts(table["text"])
    found = contexts(data, offsets)
    own = np.zeros(len(found.content), np.uint64)
    ids, tie = _row_order(table)
    row = np.searchsorted(offsets, found.start, side="right") - 1
    order = np.lexsort((found.start - offsets[row], tie[row], ids[row]))
    if len(answers):
        content = answers["content"].combine_chunks().flatten().to_numpy().view(np.uint64)
        mask = answers["mask"].combine_chunks().flatten().to_numpy().view(np.uint64)
        marks, mask, content = content[mask == _SPLIT], mask[mask != _SPLIT], content[mask != _SPLIT]
        if len(content):
            by = np.argsort(content)
            content, mask = content[by], mask[by]
            at = np.minimum(np.searchsorted(content, found.content), len(content) - 1)
            own = np.where(content[at] == found.content, mask[at], own)
        if len(marks):
            split = order[np.isin(found.content[order], marks)]
            split = split[np.sort(np.unique(found.content[split], return_index=True)[1])]
            context, _, prints = _single_windows(data, found.start[split], found.windows[split])
            again = np.ones(len(prints), bool)
            first = np.unique(prints, return_index=True)[1]
            again[first] = np.isin(prints[first], content)
            own[split] = _bits(again, found.windows[split])
    later = np.ones(len(order), bool)
    later[order[np.unique(found.content[order], return_index=True)[1]]] = False
    own[later] = (1 << 64) - 1
    window = np.repeat(found.start - np.append(0, np.cumsum(found.windows)[:-1]), found.windows) + np.arange(found.windows.sum())
    bit = (window - np.repeat(found.start, found.windows)).astype(np.uint64)
    hit = (np.repeat(own, found.windows) >> bit) & np.uint64(1) == 1
    return data, offsets, covered(window[hit], REPEAT_BYTES, len(data))


def _kept(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(~gone))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets]), pa.py_buffer(data[~gone])])


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the bytes left, of every document."""
    size = blocks.text_size(documents)
    dealt = blocks.in_blocks(documents.select("doc_id", "text"), size)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets, gone = _removed(table, answers)
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        first[inner] = gone[inner]
        sums = [np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, first)]
        return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": sums[0], "n_spans": sums[1], "kept": _kept(data, offsets, gone).cast(pa.binary())})

    return (dealt.groupBy("block").cogroup(repeated_bytes(dealt, size).groupBy("block"))
            .applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def drop_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated strings taken out of their texts; a character that lost a byte goes whole."""
    size = blocks.text_size(documents)
    dealt = blocks.in_blocks(documents, size)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets, gone = _removed(table, answers)
        character = np.cumsum((data & 0xC0) != 0x80)
        gone = np.bincount(character, gone, minlength=1)[character] > 0
        kept = _kept(data, offsets, gone).cast(pa.binary()).cast(pa.string())
        return table.drop_columns("block").set_column(table.column_names.index("text") - 1, "text", pc.if_else(table["text"].is_null(), None, kept))

    cleaned = (dealt.groupBy("block").cogroup(repeated_bytes(dealt, size).groupBy("block"))
               .applyInArrow(remove, dealt.drop("block").schema))
    return cleaned.select([F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in documents.columns])


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before."""
    cleaned = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
