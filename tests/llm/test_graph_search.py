"""Nearest neighbours against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadforge.llm.graph_search import nearest


def expected(vectors, query, k):
    scores = sorted((-float((vectors[i] * vectors[query]).sum()), i) for i in vectors if i != query)
    return [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = {k: v for k, v in enumerate(rng.normal(size=(3000, 24)) * rng.uniform(0.5, 1.5, (3000, 1)))}
    table = spark.createDataFrame([(k, v.tolist()) for k, v in vectors.items()], "vec_id bigint, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    want = {q: expected(vectors, q, 20) for q in range(0, 3000, 50)}
    found = {q: [tuple(r) for r in got if r["query_id"] == q] for q in want}
    assert all([r[1] for r in rows] == list(range(1, 21)) for rows in found.values())
    recall = np.mean([len({r[2] for r in found[q]} & {r[2] for r in want[q]}) / 20 for q in want])
    assert recall >= 0.9
    assert all(abs(r[3] - float((vectors[r[0]] * vectors[r[2]]).sum())) < 1e-12 for rows in found.values() for r in rows)


def test_recall_on_many_vectors_without_any_structure(spark):
    vectors = np.random.default_rng(6).normal(size=(15_000, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    queries = np.arange(0, 15_000, 50)
    products = vectors[queries] @ vectors.T
    products[np.arange(len(queries)), queries] = -np.inf
    best = np.argpartition(-products, 19, axis=1)[:, :20]
    want = {(int(q), int(v)) for q, own in zip(queries, best) for v in own}
    got = {(r["query_id"], r["vec_id"]) for r in nearest(table, F.col("vec_id") % 50 == 0).collect()}
    assert len(got & want) >= 0.9 * len(want)


@pytest.mark.parametrize("length", [1e5, 1e30])
def test_one_long_vector_leaves_the_others_found(spark, length):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[7] *= length
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0).collect()
    vectors = dict(enumerate(points))
    want = {(q, r[2]) for q in range(0, 3000, 50) for r in expected(vectors, q, 20)}
    assert len({(r[0], r[2]) for r in got} & want) >= 0.9 * len(want)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(k, [1.0, 0.0]) for k in range(100)] + [(100, [0.0, 1.0]), (101, [0.5, 0.5])]
    rows += [(200, None), (201, [0.0, 0.0]), (202, [float("nan"), 1.0]), (203, [None, 1.0]), (None, [1.0, 1.0]), (5, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("score", F.lit("own"))
    got = [tuple(r) for r in nearest(table, F.col("vec_id").isin(0, 100, 200), k=5).orderBy("query_id", "rank").collect()]
    assert got == [(0, k, k, 1.0) for k in range(1, 6)] + [(100, 1, 101, 0.5)] + [(100, k + 2, k, 0.0) for k in range(4)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0])], "vec_id bigint, embedding array<float>")
    assert nearest(alone, F.lit(True)).count() == 0
