"""Whitening of vectors: uncorrelated components of variance 1, the strongest first.

Components are read as fixed-point numbers, so sums are exact whatever the order of
additions. One pass adds them up and a second one adds up the products of centred vectors;
both leave one small table, from which the covariance matrix is built.

Its eigenvectors are first computed in single precision, which is cheap, and then corrected
in double precision by Ogita and Aishima's iteration. That takes only matrix products and
doubles the number of right digits each time. Eigenvalues too close to be told apart at
some step get an eigenvalue problem of their own within the space they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.llm.arrow import without_columns
from leadforge.llm.vectors import finite, matrix, of_one_size

SCALE = 64
_LARGEST = 2.0**40  # in steps of 1/scale
_ROUNDS = 12
_ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. Row k of ``directions`` is the k-th unit eigenvector."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One step of the iteration: better eigenvectors, eigenvalues, and which neighbours in
    order of eigenvalues could not be told apart."""
    gap = np.eye(len(a)) - x.T @ x
    product = x.T @ a @ x
    values = np.diag(product) / (1 - np.diag(gap))
    near = 2 * (np.linalg.norm(product - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(gap))
    apart = values[None, :] - values[:, None]
    told = np.abs(apart) > near
    change = np.where(told, (product + values[None, :] * gap) / np.where(told, apart, 1), gap / 2)
    order = np.argsort(-values, kind="stable")
    return (x + x @ change)[:, order], values[order], -np.diff(values[order]) <= near


def _split_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, close: np.ndarray) -> np.ndarray:
    """``x`` with the eigenvectors of each run of close eigenvalues solved for within their own space."""
    x = x.copy()
    edges = np.flatnonzero(np.diff(np.concatenate([[False], close, [False]]).astype(int)))
    for first, last in zip(edges[::2], edges[1::2]):
        space = np.linalg.qr(x[:, first : last + 1])[0]
        # Taking away the common part of the eigenvalues leaves their differences with all digits.
        middle = values[first : last + 1].mean()
        own = space.T @ (a @ space - middle * space)
        x[:, first : last + 1] = space @ np.linalg.eigh((own + own.T) / 2)[1][:, ::-1]
    return x


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and unit eigenvectors as columns, to double precision."""
    scale = np.abs(symmetric).max(initial=0)
    if not scale:
        return np.zeros(len(symmetric)), np.eye(len(symmetric))
    a = symmetric / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)[:, ::-1]
    best, smallest = None, np.inf
    for _ in range(_ROUNDS):
        x, values, close = _corrected(a, x)
        x = _split_clusters(a, x, values, close)
        values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
        error = np.abs(a @ x - x * values).max() + np.abs(x.T @ x - np.eye(len(a))).max()
        if error >= smallest / 2:  # no more digits to win
            break
        best, smallest = (values, x), error
    values, x = best
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, (x / np.linalg.norm(x, axis=0))[:, order]


def _fixed(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -_LARGEST, _LARGEST).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], size: int, scale: float) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield _fixed(matrix(batch.slice(at, _ROWS_AT_ONCE).column(0), size), scale)


def _sums(vectors: DataFrame, size: int, scale: float) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals = 0, [0] * size
        for part in _parts(batches, size, scale):
            n += len(part)
            totals = [a + b for a, b in zip(totals, part.sum(axis=0).tolist())]
        if n:
            yield pa.RecordBatch.from_pydict({"place": list(range(size)), "n": [n] * size, "total": list(map(str, totals))})

    parts = vectors.mapInArrow(add, "place bigint, n bigint, total string")
    found = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    return (found[0]["n"], [int(r["total"]) for r in found]) if found else (0, [0] * size)


def _covariance(vectors: DataFrame, size: int, scale: float, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix, from products of vectors centred at the mean's nearest whole numbers."""
    middle = [(2 * s + n) // (2 * n) for s in sums]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for part in _parts(batches, size, scale):
            centred = (part - np.array(middle)).astype(np.float64)
            total += centred.T @ centred
        if total.any():
            for place, own in enumerate(total):
                yield pa.RecordBatch.from_pydict({"place": [place], "products": [own.tobytes()]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(own.as_py()) for own in rows["products"])
        return pa.table({"place": rows["place"].slice(0, 1), "products": pa.array([total.tobytes()], pa.binary())})

    schema = "place bigint, products binary"
    # One row per dimension is left, however many vectors there are.
    rows = vectors.mapInArrow(multiply, schema).groupBy("place").applyInArrow(add, schema).orderBy("place").collect()
    if not rows:
        return np.zeros((size, size))
    rest = np.array([s - n * m for s, m in zip(sums, middle)]) / n
    return np.stack([np.frombuffer(r["products"]) for r in rows]) / n - np.outer(rest, rest)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 32, scale: float = SCALE) -> Whitening | None:
    """The whitening of all usable vectors of a table; None if there are none.

    At most ``components`` are kept. ``explained`` is each one's share of the whole variance
    (0 if there is none). ``identity_error`` is the largest entry by which the covariance of
    the whitened vectors differs from the identity matrix, over components with a variance.
    """
    own, size = of_one_size(vectors.select(F.col(vector).alias("vector")).filter(finite(F.col("vector"))), "vector")
    n, sums = _sums(own, size, scale)
    if not n:
        return None
    covariance = _covariance(own, size, scale, n, sums)
    values, directions = eigenvectors(covariance)
    # What is left of a variance of zero after rounding is not a variance.
    values = np.where(values > size * np.finfo(float).eps * values[0], values, 0)[:components]
    directions = directions[:, :components]
    with_variance = directions[:, values > 0] / np.sqrt(values[values > 0])
    error = with_variance.T @ covariance @ with_variance - np.eye(with_variance.shape[1])
    trace = np.trace(covariance)
    return Whitening(n, sums, directions.T, values, values / (trace or 1), float(np.abs(error).max(initial=0)))


def _deviations(centred: np.ndarray) -> list[int]:
    """Exact sums of squares."""
    if int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 2**63:
        centred = centred.astype(object)
    return (centred * centred).sum(axis=1).tolist()


def with_whitened(df: DataFrame, fitted: Whitening | None, vector: str = "embedding", scale: float = SCALE) -> DataFrame:
    """The rows of ``df`` with a usable vector, with ``whitened`` and ``deviation``.

    ``whitened`` has a number per component, null where the fitted vectors have no variance.
    ``deviation`` is the exact squared distance from the mean, times the squares of ``n`` and
    ``scale``. Columns of these names are replaced; all others stay, and so do repeated rows.
    Vectors that are null or hold null or non-finite components go. Shorter vectors than
    those fitted are filled up with zeros. Components beyond 2^40 / ``scale`` count as that.
    """
    kept = without_columns(df, ["whitened", "deviation"])
    schema = T.StructType([*kept.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.DecimalType(38, 0))])
    if fitted is None:
        return kept.sparkSession.createDataFrame([], schema)
    size = len(fitted.sums)
    usable = kept.filter(finite(F.col(vector)))
    padded = F.when(F.size(vector) < size, F.concat(F.col(vector).cast("array<double>"), F.array_repeat(F.lit(0.0), size - F.size(vector))))
    ready = usable.select(F.coalesce(padded, F.col(vector).cast("array<double>")).alias("_numbers"), *[usable[f"`{c}`"] for c in kept.columns])
    with np.errstate(divide="ignore"):
        weights = np.where(fitted.variances > 0, 1 / np.sqrt(fitted.variances), np.nan)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = max(map(abs, fitted.sums))
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                numbers = _fixed(matrix(part.column(0), size), scale)
                wide = int(np.abs(numbers).max(initial=0)) * fitted.n + far >= 2**63
                kind = object if wide else np.int64
                centred = numbers.astype(kind) * fitted.n - np.array(fitted.sums, kind)
                values = centred.astype(np.float64) / fitted.n @ fitted.directions.T * weights
                lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel(), from_pandas=True))
                exact = pa.array(map(str, _deviations(centred))).cast(pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], lists, exact], names=schema.names)

    return ready.mapInArrow(whiten, schema)
