"""SimHash fingerprints and their links, against versions that compare everything."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linewise.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids):
    """The smallest id reachable from each item, by comparing all pairs."""
    prints, names = np.array(prints, np.uint64), np.array(ids)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    while True:
        lower = np.where(near, names[None, :], names.max()).min(axis=1)
        if (lower == names).all():
            return names.tolist()
        names = lower


def test_documents(spark, documents, odd_documents, clashing, no_documents):
    prints = [plain_fingerprint(r[1]) for r in odd_documents]
    ids = [r[0] for r in odd_documents]
    expected = sorted(zip(ids, (f"{p:016x}" for p in prints), plain_components(prints, ids)))
    assert len({c for *_, c in expected}) < len(expected) - 8
    assert sorted(map(tuple, simhash.linked(documents).collect())) == expected
    assert sorted(map(tuple, simhash.linked(clashing).collect())) == expected
    assert simhash.linked(no_documents).count() == 0


def test_hashes_equal_sparks(spark):
    text = "ONE twö\tthree"
    (found,) = simhash.linked(spark.createDataFrame([(None, text)], "doc_id long, text string")).collect()
    assert int(found.fingerprint, 16) == spark.range(1).select(F.xxhash64(F.lit("one twö three"))).first()[0] % 2**64
    assert found.doc_id is None and found.component_id is None


@pytest.mark.parametrize("long_list", [4, 40, 10**6])
def test_links_of_crowded_fingerprints(spark, monkeypatch, long_list):
    """Chains, a dense ball and a crowded list, with lists split early, late and never."""
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = np.random.default_rng(3)
    prints = {0, 2**64 - 1}
    for size in (300, 60, 60):
        centre = int(rng.integers(0, 2**63)) * 2 + 1
        for _ in range(size):
            flipped = rng.choice(64 if size == 60 else 30, rng.integers(0, 6), replace=False)
            prints.add(centre ^ sum(1 << int(b) for b in flipped))
    walk = int(rng.integers(0, 2**63))
    for bit in rng.permutation(63)[:60].reshape(-1, 3):
        walk ^= sum(1 << int(b) for b in bit)
        prints.add(walk)
    prints = sorted(prints)
    found = simhash.links(spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")).collect()
    at = {p - (p >> 63 << 64): k for k, p in enumerate(prints)}
    forest = simhash._Forest(len(prints))
    forest.join(np.array([at[r.a] for r in found]), np.array([at[r.b] for r in found]))
    assert all(bin(prints[at[r.a]] ^ prints[at[r.b]]).count("1") >= 1 for r in found)
    assert forest.up.tolist() == plain_components(prints, range(len(prints)))
