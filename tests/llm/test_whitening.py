"""Whitening against an eigendecomposition of the whole covariance."""

import math

import numpy as np
import pytest

from linewise.llm import whitening

SCHEMA = "vec_id long, embedding array<double>"


def check(spark, rows, wanted=8):
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(3), wanted).toPandas()
    usable = [(k, v) for k, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max((len(v) for _, v in usable), default=0)
    x = [[math.floor(1024 * c) + 100000 for c in [*v, *[0.0] * (width - len(v))]] for _, v in usable]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[(n * c - s) / n for c, s in zip(row, sums)] for row in x]).reshape(n, width)
    values, directions = np.linalg.eigh(centred.T @ centred / max(n, 1))
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(wanted, int((values > 1e-12 * values.sum()).sum())) if n else 0
    assert len(found) == n * kept
    for k in range(kept):
        own = found[found.component == k + 1].sort_values("vec_id", kind="stable")
        order = np.argsort([i for i, _ in usable], kind="stable")
        assert own.vec_id.tolist() == [usable[i][0] for i in order]
        assert own.deviation.tolist() == [deviations[i] for i in order] and set(own.n) == {n}
        assert np.allclose(own.explained, values[k] / values.sum(), rtol=1e-9)
        assert own.identity_error.max() < 1e-9
        gap = min([abs(values[k] - v) for j, v in enumerate(values) if j != k], default=1) / values[0]
        if gap > 1e-6:
            expected = (centred @ directions[:, k] / values[k] ** 0.5)[order]
            assert np.allclose(own.whitened * np.sign(own.whitened @ expected), expected, atol=1e-12 / gap)


def test_decaying_and_flat_spectra(spark):
    rng = np.random.default_rng(5)
    for spread in (0.5 ** np.arange(20), np.ones(20)):
        check(spark, [(k, v) for k, v in enumerate((rng.normal(size=(300, 20)) * spread).tolist())])


def test_directions_that_spread_equally(spark):
    corners = [(k, [float(s * (k // 2 == d)) for d in range(6)]) for k in range(12) for s in [1 - 2 * (k % 2)]]
    check(spark, corners)


@pytest.mark.parametrize("rows", [
    [], [(1, None)], [(1, [0.5, 1.0])], [(1, [0.5]), (2, [0.5])], [(1, []), (2, [])],
    [(1, [0.5, 2.0]), (2, [1.5]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 0.0]), (6, [0.0, -3.25])],
])
def test_odd_rows(spark, rows):
    check(spark, rows)


def test_far_numbers_have_no_exact_deviation(spark):
    rows = whitening.whitened(spark.createDataFrame([(1, [1e300]), (2, [0.0])], SCHEMA)).collect()
    assert [r.deviation for r in rows] == [None, None] and sorted(round(r.whitened, 6) for r in rows) == [-1, 1]


def test_shipped_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    check(spark, [(r.vec_id, r.embedding) for r in table.collect()])
