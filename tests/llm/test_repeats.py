"""The three operators that find repeats, against plain-Python definitions."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from linewise.llm import blocks, ngram_join, recompression, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def similar_components(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()
    label = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


def without_long_strings(rows, length=100):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        result[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest())
    return result


def without_long_passages(rows, length=13):
    words = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in rows}
    first, result = {}, {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - length + 1):
            first.setdefault(tuple(words[doc_id][i:i + length]), doc_id)
    for doc_id, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first[tuple(own[i:i + length])] < doc_id:
                gone[i:i + length] = [True] * length
        kept = " ".join(word for word, g in zip(own, gone) if not g)
        result[doc_id] = (len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return result


def by_id(frame):
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_similar_documents(documents, odd_documents, small_blocks):
    expected = similar_components(odd_documents)
    assert len({c for _, c in expected.values()}) < len(expected) - 20
    assert by_id(ngram_join.similar_documents(documents)) == expected


def test_strings_of_100_bytes(documents, odd_documents, small_blocks):
    cleaned = substring_dedup.without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert by_id(cleaned) == without_long_strings(odd_documents)


def test_contexts_of_one_anchor_are_split(spark, documents, odd_documents, small_blocks, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MANY_CONTEXTS", 3)
    monkeypatch.setattr(substring_dedup, "_SHARE", 4000)
    cleaned = substring_dedup.without_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert by_id(cleaned) == without_long_strings(odd_documents)

    # made up for the test: one passage in all documents, with other text before and after it
    own = [hashlib.sha512(b"%d" % k).hexdigest() for k in range(400)]
    rows = [(k, own[k] + " ".join(own[0][i:i + 7] for i in range(40)) + own[k][::-1]) for k in range(400)]
    shared = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = substring_dedup.without_repeats(shared).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert by_id(cleaned) == without_long_strings(rows)
    size = blocks.text_size(shared)
    sent = substring_dedup.shared_contexts(blocks.in_blocks(shared, size), size).groupBy("bucket").agg(F.sum(F.size("content")).alias("n")).toPandas().n
    assert sent.max() < 0.1 * sent.sum()


def test_passages_of_13_words(documents, odd_documents, small_blocks):
    cleaned = recompression.without_shared_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256))
    assert by_id(cleaned) == without_long_passages(odd_documents)


def test_shipped_documents(spark, sf001):
    """The same comparison of word passages on a real-sized table."""
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    cleaned = recompression.without_shared_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256))
    assert by_id(cleaned) == without_long_passages([tuple(r) for r in documents.select("doc_id", "text").collect()])


def test_documents_with_one_boilerplate(spark):
    rng = random.Random(8)
    boilerplate = [f"legal{i}" for i in range(24)]
    rows = []
    for i in range(250):
        own = [f"w{rng.randrange(4)}" for _ in range(rng.randrange(3, 14))]
        rows.append((i, " ".join(boilerplate[rng.choice([0, 0, 0, 3]):] + own)))
    found = by_id(ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found == similar_components(rows)
    assert 1 < len({component for _, component in found.values()}) < 250


@pytest.mark.parametrize("run", [ngram_join.similar_documents, substring_dedup.without_repeats, recompression.without_shared_passages])
def test_empty_table(no_documents, run):
    assert run(no_documents).count() == 0


@pytest.mark.parametrize("run", [ngram_join.without_similar, substring_dedup.drop_repeats])
def test_rows_keep_their_columns(clashing, run):
    result = run(clashing)
    assert result.columns == clashing.columns
    assert {r["a.b"] for r in result.select("`a.b`").collect()} == {1}


def test_rows_without_id_come_last(spark):
    text = "x" * 150
    rows = spark.createDataFrame([(None, text), (3, text), (None, text), (3, text + "y")], "doc_id long, text string")
    left = sorted((r.doc_id is None, r.n_removed) for r in substring_dedup.without_repeats(rows).collect())
    # 100 times "x" starts at 51 places of each row; of the first row, only the byte before the second place stays
    assert [gone for none, gone in left if none] == [150, 150]
    assert sorted(gone for none, gone in left if not none) == [149, 150]
    assert {r.component_id for r in ngram_join.similar_documents(rows).collect()} <= {3, None}
    assert recompression.without_shared_passages(rows).count() == 4


def test_cut_texts_stay_valid(spark):
    text = "é" * 90
    rows = spark.createDataFrame([(1, text), (2, "a" + text + "b"), (3, None)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in substring_dedup.drop_repeats(rows).collect()}
    assert left[2] == "ab" and left[3] is None and set(left[1]) <= {"é"}
