"""Text quality scores from random-indexing word vectors and a small neural network.

1. Every token (a word or a run of signs) has a fixed sparse random vector. A token's word
   vector is the sum of the random vectors of its neighbours over the whole corpus.
2. A document is described by the mean and the spread of its tokens' word vectors.
3. A two-layer network learns the label from a bounded sample of labelled documents. Part
   of the sample sets the temperature that makes its outputs probabilities.

Tokens are hashed into a fixed number of buckets, so the vectors have a fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.llm.arrow import append_columns, blocks, raw_texts

SAMPLE_ROWS = 20_000
BUCKETS = 1 << 14
SIZE = 64
_ENTRIES = 4  # of each random vector that are not zero
_REACH = 2  # neighbours on each side
_HIDDEN = 32
_TOKENS_AT_ONCE = 1 << 12
_IN_WORD = [b > 127 or chr(b).isalnum() for b in range(256)]
_IN_SIGN = [not w and chr(b).isprintable() and b != 32 for b, w in enumerate(_IN_WORD)]
_SIGNS_TO_SPACE = bytes(b if w else 32 for b, w in enumerate(_IN_WORD))
_WORDS_TO_SPACE = bytes(b if g else 32 for b, g in enumerate(_IN_SIGN))

_random = np.random.default_rng(7)
_PLACES = np.argsort(_random.random((BUCKETS, SIZE)), axis=1)[:, :_ENTRIES]
_SIGNS = _random.choice([-1.0, 1.0], (BUCKETS, _ENTRIES))


def token_buckets(text: bytes | None) -> np.ndarray:
    """The buckets of a text's words, then those of its runs of signs, each in their order."""
    tokens = (text or b"").translate(_SIGNS_TO_SPACE).split() + (text or b"").translate(_WORDS_TO_SPACE).split()
    return np.fromiter(map(zlib.crc32, tokens), np.int64, len(tokens)) % BUCKETS


@dataclass
class QualityModel:
    vectors: np.ndarray  # a word vector for each bucket
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # weights and biases of both layers
    temperature: float


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors from all rows of a ``text`` column; zero for buckets never seen.

    Each task returns at most one row per bucket, whatever it has read.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for part in blocks(batch, "text", 4 << 20):
                gap = np.full(_REACH, -1)  # keeps documents apart
                own = np.concatenate([x for t in raw_texts(part, "text") for x in (token_buckets(t), gap)])
                for far in range(1, _REACH + 1):
                    left, right = own[:-far], own[far:]
                    real = (left >= 0) & (right >= 0)
                    left, right = left[real], right[real]
                    for word, near in ((left, right), (right, left)):
                        for k in range(_ENTRIES):
                            total += np.bincount(word * SIZE + _PLACES[near, k], _SIGNS[near, k], BUCKETS * SIZE)
        rows = total.reshape(BUCKETS, SIZE).astype(np.int64)
        used = np.flatnonzero(rows.any(axis=1))
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows[used].ravel()), SIZE).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), vectors], names=["bucket", "vector"])

    parts = texts.mapInArrow(add, "bucket bigint, vector array<bigint>")
    sums = parts.groupBy("bucket").agg(*[F.sum(F.col("vector")[k]).alias(f"v{k}") for k in range(SIZE)]).toArrow()
    vectors = np.zeros((BUCKETS, SIZE))
    if sums.num_rows:
        vectors[sums["bucket"].to_numpy()] = np.column_stack([sums[f"v{k}"].to_numpy() for k in range(SIZE)])
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """Per text the mean and the standard deviation of its tokens' vectors; zeros without tokens."""
    both = np.hstack([vectors, vectors * vectors])
    sums = np.zeros((len(texts), both.shape[1]))
    for k, text in enumerate(texts):
        tokens = token_buckets(text)
        for at in range(0, len(tokens), _TOKENS_AT_ONCE):
            sums[k] += both[tokens[at : at + _TOKENS_AT_ONCE]].sum(axis=0)
        sums[k] /= max(1, len(tokens))
    mean, square = np.hsplit(sums, 2)
    return np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, (hidden @ layers[2] + layers[3])[:, 0]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.003) -> list[np.ndarray]:
    """Both layers, fitted to 0/1 labels by Adam on the logistic loss with weight decay."""
    rng = np.random.default_rng(11)
    shapes = [(x.shape[1], _HIDDEN), (_HIDDEN,), (_HIDDEN, 1), (1,)]
    layers = [rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 else np.zeros(s) for s in shapes]
    first, second, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            own = order[at : at + batch]
            hidden, logit = _forward(x[own], layers)
            error = ((_sigmoid(logit) - y[own]) / len(own))[:, None]
            back = (error @ layers[2].T) * (1 - hidden * hidden)
            slopes = [x[own].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum(axis=0)]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope * slope - second[k])
                layers[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Learn 0/1 labels of documents.

    Word vectors come from the texts of all of ``docs``. The network learns from at most
    ``sample_rows`` labelled documents, those whose ids have the smallest hashes. Labels
    with a null id or value are ignored. Without any usable label every score will be 0.5.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    vectors = word_vectors(own.select("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).dropna().distinct()
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    marked = own.join(F.broadcast(sample), "id")  # at most sample_rows pairs of numbers
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def start():
        return lambda rows: [pooled(raw_texts(rows, "text"), shared.value).tolist()]

    field = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])
    rows = append_columns(marked, field, start, "text", 4 << 20).select("id", "label", "features").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * SIZE)
    y = rows["label"].to_numpy().astype(float)
    if not len(y):
        flat = [np.zeros(s) for s in ((2 * SIZE, _HIDDEN), _HIDDEN, (_HIDDEN, 1), 1)]
        return QualityModel(vectors, np.zeros(2 * SIZE), np.ones(2 * SIZE), flat, 1.0)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / scale
    held = np.random.default_rng(5).random(len(y)) < 0.2
    layers = _train(x[~held], y[~held]) if (~held).any() else _train(x, y)
    logit = _forward(x[held], layers)[1]
    temperatures = np.exp(np.linspace(-1, 3, 41))
    loss = [np.logaddexp(0, np.where(y[held] == 1, -logit, logit) / t).sum() for t in temperatures]
    return QualityModel(vectors, mean, scale, layers, float(temperatures[int(np.argmin(loss))]) if held.any() else 1.0)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text's label is 1; a column of that name is
    replaced. Null and empty texts are scored as texts without tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        fitted = shared.value

        def score(rows: pa.RecordBatch) -> list:
            x = (pooled(raw_texts(rows, text), fitted.vectors) - fitted.mean) / fitted.scale
            return [_sigmoid(_forward(x, fitted.layers)[1] / fitted.temperature)]

        return score

    return append_columns(docs, T.StructType([T.StructField("score", T.DoubleType())]), start, text, 4 << 20)
