"""Exact search against a plain comparison of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from leadforge.llm import exact_search
from leadforge.llm.exact_search import top_rows


def expected(vectors, queries, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


def run(spark, vectors, every, k=5):
    table = spark.createDataFrame([(i, v) for i, v in vectors.items()], "vec_id bigint, embedding array<double>").withColumn("rank", F.lit("own"))
    return sorted(tuple(r) for r in top_rows(table, F.col("vec_id") % every == 0, k).collect())


def test_equals_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "_LEAST_ROWS", 100)
    monkeypatch.setattr(exact_search, "_TASK_NUMBERS", 400)  # several blocks of queries
    rng = np.random.default_rng(4)
    sparse = np.where(rng.random((900, 12)) < 0.5, 0, rng.normal(size=(900, 12)))
    sparse[100:400] = sparse[100]  # many copies, so many equal scores
    vectors = dict(enumerate(sparse.tolist()))
    assert run(spark, vectors, 20) == expected(vectors, range(0, 900, 20), 5)


def test_huge_components_are_exact_and_leave_others_alone(spark):
    vectors = {k: [k / 7, -1.5, 0.25] for k in range(40)} | {40: [3e7, 1.0, 2.0], 41: [-3e9, 5.0, 0.0]}
    assert run(spark, vectors, 10) == expected(vectors, range(0, 42, 10), 5)
    top = run(spark, {0: [1e30], 1: [1e30], 2: [1e29], 3: [-1e30]}, 4)
    assert top == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 2**63 - 1), (0, 3, 3, -(2**63))]


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (None, [1.0, 1.0]), (5, [2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert sorted(tuple(r) for r in top_rows(table, F.lit(True)).collect()) == [
        (0, 1, 5, 131072), (0, 2, 1, 0), (1, 1, 0, 0), (1, 2, 5, 0), (5, 1, 0, 131072), (5, 2, 1, 0),
    ]
    assert top_rows(table.limit(0), F.lit(True)).count() == 0
    assert top_rows(table.limit(1), F.lit(True)).count() == 0
