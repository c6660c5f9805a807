"""Whitening against numpy's double-precision eigenvectors and exact integer arithmetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadforge.llm.whitening import eigenvectors, fit_whitening, with_whitened


def symmetric(values, seed=1):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (basis * values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [
        np.arange(40, 0, -1.0),
        np.concatenate([[5.0, 5 - 1e-9, 5 - 2e-9, 3, 3, 3], np.linspace(2, 0.1, 20)]),
        np.concatenate([[1e6, 1e6 - 1e-4], np.geomspace(1, 1e-6, 10), np.zeros(3)]),
        np.zeros(4),
        np.ones(6),
    ],
    ids=["apart", "clusters", "scales", "zero", "one"],
)
def test_eigenvectors_reach_double_precision(values):
    a = symmetric(values)
    found, vectors = eigenvectors(a)
    size = max(np.abs(values).max(), 1)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * size


def test_close_eigenvalues_keep_their_own_vectors():
    a = np.diag([3.0, 3 - 1e-6, 1, 0.5])
    _, vectors = eigenvectors(a)
    assert np.abs(np.abs(vectors) - np.eye(4)).max() < 1e-9


def test_whitened_table(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) + 3).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    odd = [(900, None), (901, [None] * 9), (902, [float("nan")] * 9), (903, [float("inf")] + [0.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("whitened", F.lit("own"))
    fitted = fit_whitening(table, components=5)
    got = {r["vec_id"]: r for r in with_whitened(table, fitted).collect()}
    assert sorted(got) == list(range(700)) and fitted.n == 700

    x = np.floor(64 * data.astype(np.float64)).astype(np.int64)
    exact = ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[k]["deviation"]) for k in range(700)] == exact.tolist()
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 700)
    want = centred @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    have = np.array([got[k]["whitened"] for k in range(700)])
    assert np.abs(have * np.sign((have * want).sum(axis=0)) - want).max() < 1e-9
    assert np.abs(have.T @ have / 700 - np.eye(5)).max() < 1e-9
    assert np.abs(fitted.explained - values[::-1][:5] / values.sum()).max() < 1e-12
    assert fitted.identity_error < 1e-9


def test_no_variance_huge_and_short_vectors(spark):
    def run(rows):
        table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        return sorted(map(tuple, with_whitened(table, fit_whitening(table)).select("vec_id", "whitened", "deviation").collect()))

    assert run([]) == []
    assert run([(1, [0.5, 0.5]), (1, [0.5, 0.5])]) == [(1, [None, None], 0)] * 2
    short = run([(1, []), (2, [1.0]), (3, [1.0, 2.0])])
    assert short == run([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 2.0])])
    far = run([(1, [1e30]), (2, [-1e30]), (3, [0.0])])
    assert [int(r[2]) for r in far] == [(3 * 2**40) ** 2, (3 * 2**40) ** 2, 0]
