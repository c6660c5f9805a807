"""Exact search for the rows with the largest inner product, one term at a time.

Components become whole numbers, so scores are exact and don't depend on the order of
additions. A task holds an inverted index over one shard of the rows: for each dimension
(a term) the rows with a weight there. It works through the terms of a block of queries and
adds each product to a dense array of scores. The best rows of each shard are found by a
partition of that array and merged over all shards.

Every query is compared with every row. The number of comparisons grows with both tables;
each task sees a bounded part of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.llm.vectors import finite, matrix, of_one_size
from leadforge.session import checkpointed

_TASK_NUMBERS = 1 << 22  # components in one shard, or in one block of queries
_SCORES = 1 << 20  # scores held at once
_LEAST_ROWS = 2048  # a smaller shard isn't worth a task
_WIDE = 1 << 20  # components from here on may need more than 64 bits for a score
_LONG = np.iinfo(np.int64)


def whole_weights(vectors: np.ndarray, scale: float) -> np.ndarray:
    """``floor(scale * component)``, as Python integers where 64 bits may not do."""
    weights = np.floor(vectors * scale)
    if np.abs(weights).max(initial=0) < 2**62:
        return weights.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(weights)


def inverted_index(weights: np.ndarray) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """For each dimension the rows with a weight there, and the weights."""
    lists = []
    for own in weights.T:
        rows = np.flatnonzero(own)
        # A list of all rows is a plain slice, which needs no lookups.
        lists.append((slice(None) if len(rows) == len(own) else rows, own[rows]))
    return lists


def accumulate(index: list[tuple[slice | np.ndarray, np.ndarray]], queries: np.ndarray, n_rows: int, kind) -> np.ndarray:
    """The inner product of each query with each row, from the terms that a query has."""
    scores = np.zeros((len(queries), n_rows), kind)
    for query, own in zip(queries, scores):
        for term in np.flatnonzero(query):
            rows, weights = index[term]
            own[rows] += query[term] * weights
    return scores


def best_rows(scores: np.ndarray, ids: np.ndarray, own_id: int, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, without the query's own row; equal scores go by
    smaller id. ``ids`` must ascend."""
    more = min(k + 1, len(scores))
    bar = np.partition(scores, len(scores) - more)[len(scores) - more]
    places = np.concatenate([np.flatnonzero(scores > bar), np.flatnonzero(scores == bar)[:more]])
    places = places[ids[places] != own_id]
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _number_type(queries: np.ndarray, weights: np.ndarray):
    """The smallest type that holds every score and every sum on the way to it."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(weights).max(initial=0)) * queries.shape[1]
    return np.int32 if largest < 2**31 else np.int64 if largest < 2**63 else object


def _search(rows: pa.Table, asked: pa.Table, k: int, size: int, scale: float) -> pa.Table:
    """The best ``k`` rows of one shard for each query of a block."""
    out: list[tuple[int, int, int]] = []
    if rows.num_rows and asked.num_rows:
        rows = rows.sort_by("id")
        ids, weights = rows["id"].to_numpy(), whole_weights(matrix(rows["vector"], size), scale)
        query_ids, queries = asked["id"].to_numpy(), whole_weights(matrix(asked["vector"], size), scale)
        kind = _number_type(queries, weights)
        index, queries = inverted_index(weights.astype(kind)), queries.astype(kind)
        at_once = max(1, _SCORES // len(ids))
        for at in range(0, len(queries), at_once):
            scores = accumulate(index, queries[at : at + at_once], len(ids), kind)
            for own_id, own in zip(query_ids[at : at + at_once].tolist(), scores):
                for place in best_rows(own, ids, own_id, k):
                    out.append((own_id, int(ids[place]), min(max(int(own[place]), _LONG.min), _LONG.max)))
    columns = zip(*out) if out else ([], [], [])
    return pa.table({name: pa.array(list(values), pa.int64()) for name, values in zip(("query_id", "id", "score"), columns)})


def top_rows(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row where ``is_query`` holds, the ``k`` other
    rows with the largest inner product of ``floor(scale * component)``.

    Fewer than ``k`` other rows are all returned. Equal scores are ranked by smaller id.
    Vectors that are null or hold null or non-finite components take no part, nor do rows
    with a null id. Repeated rows count once; other rows with the query's id are not
    compared with it. Shorter vectors are filled up with zeros. Scores beyond the range of
    a long are cut to its ends. Other columns are not read.
    """
    own = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked"))
    own = own.filter(F.col("id").isNotNull() & finite(F.col("vector"))).distinct().transform(checkpointed)
    own, size = of_one_size(own, "vector")
    # A few very large vectors would slow down all others that share a task with them.
    wide = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double")))) * scale >= _WIDE
    rows, asking, any_wide = own.agg(F.count("*"), F.count_if("asked"), F.coalesce(F.bool_or(wide), F.lit(False))).first()
    shards = 1 + max(rows * size // _TASK_NUMBERS, min(2 * own.sparkSession.sparkContext.defaultParallelism, rows // _LEAST_ROWS))
    blocks = 1 + asking * size // _TASK_NUMBERS

    def dealt(parts: int) -> Column:
        return wide.cast("int") * parts + F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    all_shards, all_blocks = (F.explode(F.sequence(F.lit(0), F.lit((1 + any_wide) * n - 1))) for n in (shards, blocks))
    held = own.select("id", "vector", dealt(shards).alias("shard"), all_blocks.alias("block"))
    asked = own.filter("asked").select("id", "vector", dealt(blocks).alias("block"), all_shards.alias("shard"))
    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
        lambda some, questions: _search(some, questions, k, size, scale), "query_id bigint, id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
