"""Whitened vectors against a dense eigendecomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnwatch.llm.whitening import principal_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>"


def test_whitened_vectors_match_a_dense_solution(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) + 3).astype(np.float32)
    odd = [None, [], [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] * 20, [1e30] * 20, [1.0, 2.0]]
    rows = [*enumerate(x.tolist()), *[(1000 + i, v) for i, v in enumerate(odd)], (5, x[5].tolist()), (None, x[6].tolist())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({"entries": F.lit(1), "component": F.lit("x")})
    got = whitened_vectors(docs).collect()
    whole = np.floor(np.concatenate([x, x[5:7]]).astype(np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(whole), whole.sum(axis=0)
    centred = (whole * n - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == n * 8 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-12
    by = {}
    for r in got:
        by.setdefault(r.component, {})[r.vec_id] = r
    for k in range(8):
        want = centred @ vectors[:, k] / np.sqrt(values[k])
        mine = np.array([by[k + 1][i].whitened for i in range(300)])
        assert np.abs(np.abs(mine @ want[:300]) / np.linalg.norm(mine) / np.linalg.norm(want[:300]) - 1) < 1e-12
        assert np.abs(np.abs(mine) - np.abs(want[:300])).max() < 1e-9
        assert by[k + 1][7].explained == pytest.approx(values[k] / values.sum(), rel=1e-12)
    assert all(by[1][i].deviation == sum((int(a) * n - int(s)) ** 2 for a, s in zip(whole[i], sums, strict=True)) for i in range(300))


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], SCHEMA)
    assert whitened_vectors(same).collect() == whitened_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    line = whitened_vectors(spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], SCHEMA)).collect()
    assert {(r.component, round(r.explained, 9)) for r in line} == {(1, 1.0)} and len(line) == 5


@pytest.mark.parametrize("size", [1, 3, 12, 90])
def test_components_of_matrices_known_by_their_products(size):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(size, size))
    a = a @ a.T
    values, vectors = principal_components(lambda b: a @ b, size, 8)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:8], rtol=1e-9)
    assert np.abs(a @ vectors - vectors * values).max() < 1e-12 * values[0]
