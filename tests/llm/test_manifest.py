"""Merkle manifests against a plain tree built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linewise.llm import manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes, arity):
    """The root, and for each node its siblings level by level as (left, right)."""
    proofs, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        groups = [range(k, min(k + arity, len(nodes))) for k in range(0, len(nodes), arity)]
        for group in groups:
            for k in group:
                for owner in owners[k]:
                    proofs[owner].append(([nodes[j] for j in group if j < k], [nodes[j] for j in group if j > k]))
        owners = [[o for k in group for o in owners[k]] for group in groups]
        nodes = [H(*[nodes[k] for k in group]) for group in groups]
    return nodes[0], proofs


def plain_audit(rows, arity):
    """rows of (doc_id, source, lang, n_chars, text, found n_chars or None)."""
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row[:5]), row))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    below = {lang: plain_tree([n[2] for n in sorted(trees[lang], key=lambda n: n[:3])], arity) for lang in langs}
    root, above = plain_tree([below[lang][0] for lang in langs], arity)
    result = []
    for lang, higher in zip(langs, above):
        subroot, proofs = below[lang]
        for (*_, leaf, row), proof in zip(sorted(trees[lang], key=lambda n: n[:3]), proofs):
            own = leaf if row[5] is None else plain_leaf((*row[:3], row[5], row[4]))
            for left, right in proof + higher:
                own = H(*left, own, *right)
            siblings = H(*[s for step in proof + higher for side in step for s in side])
            result.append((row[0], leaf, subroot, root, siblings, own, own == root))
    return result


def with_found(rows):
    """Every third row as found later: its character count is one more."""
    now = F.struct(*[(F.col(f) + 1 if f == "n_chars" else F.col(f)).alias(f) for f in manifest.FIELDS])
    return rows.withColumn("found", F.when(F.col("doc_id") % 3 == 0, now))


@pytest.mark.parametrize("arity, count", [(2, 130), (3, 130), (5, 40), (2, 1), (2, 0)])
def test_equals_plain_tree(spark, odd_documents, arity, count):
    langs = [None, "", "en", "en", "en", "en", "zé", "a"]
    rows = [(r[0], r[3], langs[k % 8] if k < 100 else f"lone{k}", r[4], r[1]) for k, r in enumerate(odd_documents[:count])]
    rows += [(None, None, None, None, None), *rows[:9], *rows[:3]] if count > 1 else []
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(4)
    expected = plain_audit([(*r, r[3] + 1 if r[0] is not None and r[0] % 3 == 0 and r[3] is not None else None) for r in rows], arity) if rows else []
    found = manifest.audited(with_found(table.withColumn("place", F.lit(1)).withColumn("digest", F.lit("x"))), arity).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, *map(str, r[1:]))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert count < 2 or {r.verified for r in found} == {True, False}
