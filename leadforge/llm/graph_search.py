"""Approximate nearest neighbours by inner product, with robust-pruned graphs.

Vectors are dealt by length and by a hash of their ids into shards of bounded size. A shard
holds lengths of one magnitude, so a very long vector costs the others no precision. It gets a
directed graph: every vector is linked to others that a greedy search for it came across,
without those that lie much closer to a link already kept. A query walks each shard's
graph with a beam of candidates, and the best results of all shards are merged. How wide the
beam must be depends on the data, so every shard tries it out on some of its own vectors.

Equal vectors are one node with a list of ids, so copies cost nothing and lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.session import checkpointed

SHARD_ROWS = 20_000
QUERY_BLOCK = SHARD_ROWS  # as each block gets a copy of every graph, it should not be smaller than one
DEGREE = 32
BEAM = 128  # the narrowest; it is doubled up to three times
RECALL = 0.95  # wanted of a shard's own trial
_TRIALS = 64
BUILD_BEAM = 64
RELAXED = 1.2  # how much longer than the detour a link may be before it is dropped
_PICKS = 4  # candidates expanded at once
_BATCH = 512


def _search(points: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int, by_product: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``beam`` nearest nodes found and their squared distances, nearest first.

    With ``by_product`` the nodes with the largest inner product come first, whatever their
    length. Unused places hold node -1 at infinite distance.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    squares = np.zeros(len(points), points.dtype) if by_product else np.einsum("ij,ij->i", points, points)

    def distance(nodes: np.ndarray) -> np.ndarray:
        return squares[nodes] - 2 * np.einsum("bkd,bd->bk", points[nodes], queries)

    found = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf)
    found[:, 0], far[:, 0] = entry, distance(np.full((n, 1), entry))[:, 0]
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    done = np.zeros((n, beam), bool)
    active = np.arange(n)
    while len(active):
        waiting = np.where(done[active] | (found[active] < 0), np.inf, far[active])
        active, waiting = active[np.isfinite(waiting).any(axis=1)], waiting[np.isfinite(waiting).any(axis=1)]
        if not len(active):
            break
        row = rows[: len(active)]
        picks = np.argpartition(waiting, _PICKS, axis=1)[:, :_PICKS]
        real = np.isfinite(np.take_along_axis(waiting, picks, axis=1))
        chosen = np.where(real, np.take_along_axis(found[active], picks, axis=1), -1)
        marks = done[active]
        marks[row, picks] = True
        near = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        # Distances only differ by the query's own square, which changes no order.
        own = squares[near] - 2 * np.einsum("bkd,bd->bk", points[near], queries[active])
        own[near < 0] = np.inf
        all_far = np.hstack([far[active], own])
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, axis=1)
        found[active] = np.take_along_axis(np.hstack([found[active], near]), order, axis=1)
        done[active] = np.take_along_axis(np.hstack([marks, near < 0]), order, axis=1)
    return found, far + np.einsum("ij,ij->i", queries, queries)[:, None]


def _prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int, room: int) -> np.ndarray:
    """For each node at most ``degree`` of its nearest candidates, without those to which a
    kept link gives a short detour; the other of ``room`` places are -1."""
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    own = points[candidates]
    far = ((own - points[nodes][:, None]) ** 2).sum(axis=2)
    far[candidates < 0] = np.inf
    order = np.argsort(far, axis=1, kind="stable")[:, : 2 * BUILD_BEAM]
    candidates, far = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(far, order, axis=1)
    own = np.take_along_axis(own, order[:, :, None], axis=1)
    squares = (own**2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * own @ own.transpose(0, 2, 1)
    alive = np.isfinite(far)
    kept = np.full((len(nodes), room), -1)
    row = np.arange(len(nodes))
    for k in range(degree):
        pick = alive.argmax(axis=1)
        real = alive[row, pick]
        if not real.any():
            break
        kept[real, k] = candidates[row, pick][real]
        alive &= ~(real[:, None] & (RELAXED**2 * between[row, pick] <= far))
        alive[row, pick] = False
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE) -> tuple[np.ndarray, int]:
    """The links of each point (unused places are -1) and the node where searches start."""
    n = len(points)
    random = np.random.default_rng(3)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    room = degree + degree // 2  # links back are pruned only when this is used up
    links = np.full((n + 1, room), -1)  # the last row serves unused places
    links[:n, : degree // 2] = random.integers(0, n, (n, degree // 2))
    order = random.permutation(n)
    for at in range(0, n, _BATCH):
        nodes = order[at : at + _BATCH]
        found, _ = _search(points, links, entry, points[nodes], BUILD_BEAM)
        links[nodes] = _prune(points, nodes, np.hstack([found, links[nodes]]), degree, room)
        _link_back(points, links, nodes, degree)
    return links, entry


def _link_back(points: np.ndarray, links: np.ndarray, nodes: np.ndarray, degree: int) -> None:
    """Link the new neighbours of ``nodes`` back to them; prune those that run out of room."""
    room = links.shape[1]
    to, back = links[nodes].ravel(), np.repeat(nodes, room)
    to, back = to[to >= 0], back[to >= 0]
    while len(to):
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        own, first, count = np.unique(to, return_index=True, return_counts=True)
        used = (links[own] >= 0).sum(axis=1)
        place = np.arange(len(to)) - np.repeat(first, count) + np.repeat(used, count)
        fits = place < room
        links[to[fits], place[fits]] = back[fits]
        full = own[used + count > room]
        links[full] = _prune(points, full, links[full], degree, room)
        to, back = to[~fits], back[~fits]


def fitting_beam(points: np.ndarray, links: np.ndarray, entry: int, k: int = 20) -> int:
    """The narrowest beam that finds enough of the ``k`` largest products of some of the points."""
    queries = points[np.random.default_rng(5).permutation(len(points))[:_TRIALS]]
    k = min(k, len(points))
    best = np.argpartition(-(queries @ points.T), k - 1, axis=1)[:, :k]
    for beam in (BEAM, 2 * BEAM, 4 * BEAM):
        found, _ = _search(points, links, entry, queries, beam, by_product=True)
        if np.mean([np.isin(b, f).mean() for b, f in zip(best, found)]) >= RECALL:
            return beam
    return 8 * BEAM


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)


def _index(rows: pa.Table) -> pa.Table:
    """One shard's graph over its distinct vectors, as one row of packed arrays."""
    size, shard = rows["size"][0].as_py(), rows["shard"][0].as_py()
    vectors, node = np.unique(_matrix(rows["vector"], size), axis=0, return_inverse=True)
    ids = rows["id"].to_numpy()
    order = np.lexsort((ids, node.ravel()))
    scaled = vectors / np.abs(vectors).max()
    squares = (scaled**2).sum(axis=1)
    # One more dimension gives all points the same length; then the nearest has the largest product.
    lift = np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]
    links, entry = build_graph(np.hstack([scaled, lift]).astype(np.float32))
    beam = fitting_beam(scaled.astype(np.float32), links, entry)
    packed = {"vectors": vectors, "links": links.astype(np.int32), "ids": ids[order], "counts": np.bincount(node.ravel())}
    made = {"size": pa.array([size], pa.int32()), "shard": pa.array([shard], pa.int32()), "entry": pa.array([entry], pa.int32()), "beam": pa.array([beam], pa.int32())}
    return pa.table(made | {k: pa.array([v.tobytes()], pa.binary()) for k, v in packed.items()})


def graph_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: the graph over all usable rows of ``id`` and ``vector``.

    Vectors of different sizes never share a shard, nor do those whose lengths differ by more
    than 16 times. The number of shards follows the number of rows, so a shard fits one task
    at any scale.
    """
    shards = 1 + vectors.count() // shard_rows
    largest = F.array_max(F.transform("vector", F.abs))
    # Squares of parts of the largest component can't overflow.
    parts = F.aggregate(F.transform("vector", lambda x: x / F.col("largest")), F.lit(0.0), lambda total, x: total + x * x)
    magnitude = F.round((F.log2("largest") + F.log2(parts) / 2) / 4)
    shard = magnitude * shards + F.pmod(F.xxhash64("id"), F.lit(shards))
    dealt = vectors.withColumn("largest", largest).withColumns({"size": F.size("vector"), "shard": shard.cast("int")}).drop("largest")
    schema = "size int, shard int, entry int, beam int, vectors binary, links binary, ids binary, counts binary"
    return dealt.groupBy("size", "shard").applyInArrow(_index, schema)


def _answer(graph: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The best ``k`` rows of one shard for each query of a block."""
    out: tuple[list, list, list] = ([], [], [])
    if graph.num_rows and asked.num_rows:
        row = graph.slice(0, 1).to_pylist()[0]
        size = row["size"]
        vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
        links = np.frombuffer(row["links"], np.int32).reshape(len(vectors) + 1, -1)
        ids, counts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int64)
        firsts = np.cumsum(counts) - counts
        points = (vectors / np.abs(vectors).max()).astype(np.float32)
        queries = _matrix(asked["vector"], size)
        for at in range(0, len(queries), _BATCH):
            block = queries[at : at + _BATCH]
            scaled = (block / np.abs(block).max(axis=1, keepdims=True)).astype(np.float32)
            found, _ = _search(points, links, row["entry"], scaled, max(row["beam"], 2 * k), by_product=True)
            for own, query, nodes in zip(asked["id"].to_numpy()[at : at + _BATCH], block, found):
                nodes = nodes[nodes >= 0]
                scores = (vectors[nodes] * query).sum(axis=1)
                # Of equal vectors only the smallest k ids, besides the query's own, can be among the best.
                copies = [ids[firsts[n] : firsts[n] + min(counts[n], k + 1)] for n in nodes]
                near, score = np.concatenate(copies), np.repeat(scores, list(map(len, copies)))
                near, score = near[near != own], score[near != own]
                best = np.lexsort((near, -score))[:k]
                out[0].append(np.full(len(best), own))
                out[1].append(near[best])
                out[2].append(score[best])
    parts = [np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(out, (np.int64, np.int64, np.float64))]
    return pa.table(dict(zip(("query_id", "id", "score"), parts)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: for each row where ``is_query`` holds, the ``k`` other
    rows found with the largest inner product, computed in double precision.

    Equal scores are ranked by smaller id. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows with a null id. Repeated rows count
    once. Vectors are only compared with others of the same size.
    """
    own = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asked"))
    own = own.filter(F.col("id").isNotNull() & usable(F.col("vector"))).distinct().transform(checkpointed)
    graphs = graph_index(own.select("id", "vector")).transform(checkpointed)

    queries = own.filter("asked").select("id", "vector", F.size("vector").alias("size"))
    blocks = 1 + queries.count() // QUERY_BLOCK
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    asked = queries.join(graphs.select("size", "shard"), "size")
    served = graphs.join(queries.select("size", "block").distinct(), "size")
    # Both sides come from the same tables; renaming gives them columns of their own.
    asked, served = asked.toDF(*asked.columns), served.toDF(*served.columns)
    keys = ["size", "shard", "block"]
    found = served.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        lambda graph, questions: _answer(graph, questions, k), "query_id bigint, id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
