"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in their tasks and sums the counts with
Spark. The log-probability matrix (buckets x languages) has a fixed size and is broadcast;
a text is scored by adding up the matrix rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from leadforge.llm.arrow import append_columns, blocks

UNDETERMINED = "und"
BUCKETS = 1 << 15
LONGEST_GRAM = 3
_PAD = "\0" * (LONGEST_GRAM - 1)
_PIECE_CHARS = 1 << 19
_MULTIPLIER = np.uint32(0x9E3779B1)  # the golden ratio as a 32-bit fraction


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray  # one value per language
    log_prob: np.ndarray  # (BUCKETS + 1) x languages; the last row is for padding and zero


def _pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """Groups of texts as ``(owner of each piece, buckets by n-gram length, piece starts)``.

    A long text is cut into pieces. A piece goes on for the length of an n-gram into the next
    one, so that n-grams across the cut count too.
    """
    owners: list[int] = []
    parts: list[str] = []
    size = 0
    for k, text in enumerate(map(str.lower, texts)):
        for at in range(0, max(1, len(text)), _PIECE_CHARS):
            owners.append(k)
            parts.append(text[at : at + _PIECE_CHARS + len(_PAD)])
            size += len(parts[-1]) + len(_PAD)
            if size >= _PIECE_CHARS:
                yield _hashed(owners, parts)
                owners, parts, size = [], [], 0
    if parts:
        yield _hashed(owners, parts)


def _hashed(owners: list[int], parts: list[str]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    codes = np.frombuffer((_PAD.join(parts) + _PAD * 2).encode("utf-32-le", "surrogatepass"), np.uint32)
    total = len(codes) - len(_PAD)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + len(_PAD)
    starts = np.cumsum(sizes) - sizes
    padding = codes[:total] == 0
    grams, state = [], np.zeros(total, np.uint32)
    for n in range(LONGEST_GRAM):
        state = (state ^ (state >> np.uint32(15)) ^ codes[n : n + total]) * _MULTIPLIER + np.uint32(n)
        bucket = (state >> np.uint32(17)).astype(np.int64)
        bucket[padding | (codes[n : n + total] == 0)] = BUCKETS
        for start, part in zip(starts, parts):
            bucket[start + _PIECE_CHARS : start + len(part)] = BUCKETS  # the next piece counts them
        grams.append(bucket)
    return np.asarray(owners), grams, starts


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Naive Bayes with add-one smoothing from all rows that have a text and a language.

    Each task returns at most ``BUCKETS + 1`` counts per language, whatever it has read;
    the last one counts the language's documents.
    """
    rows = labelled.select(labelled[text].alias("text"), labelled[lang].alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in blocks(batch, "text"):
                texts: dict[str, list[str]] = {}
                for t, label in zip(part["text"].to_pylist(), part["lang"].to_pylist()):
                    texts.setdefault(label, []).append(t)
                for label, own in texts.items():
                    total = counts.setdefault(label, np.zeros(BUCKETS + 1, np.int64))
                    for _, grams, _ in _pieces(own):
                        for bucket in grams:
                            total[:BUCKETS] += np.bincount(bucket, minlength=BUCKETS + 1)[:BUCKETS]
                    total[BUCKETS] += len(own)
        for label, total in counts.items():
            bucket = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [label] * len(bucket), "bucket": bucket, "n": total[bucket]})

    sums = rows.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").sum("n").toArrow()
    names = sorted(set(sums["lang"].to_pylist()))
    place = {name: k for k, name in enumerate(names)}
    counts = np.zeros((BUCKETS + 1, len(names)))
    counts[sums["bucket"].to_numpy(), [place[x] for x in sums["lang"].to_pylist()]] = sums[2].to_numpy()
    documents = counts[BUCKETS]
    smooth = counts[:BUCKETS] + 1
    log_prob = np.vstack([np.log(smooth / smooth.sum(axis=0)), np.zeros(len(names))])
    return LanguageModel(names, np.log(documents / documents.sum()) if names else documents, log_prob)


def _score(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    known = [k for k, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
    if known:
        logs = np.tile(model.log_prior, (len(known), 1))
        for owners, grams, starts in _pieces([texts[k] for k in known]):
            per_place = sum(model.log_prob[bucket] for bucket in grams)
            np.add.at(logs, owners, np.add.reduceat(per_place, starts, axis=0))
        best = logs.argmax(axis=1)
        certainty = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        for k, b, p in zip(known, best, certainty):
            langs[k], scores[k] = model.languages[b], float(p)
    return langs, scores


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its posterior probability ``score``.

    A null text and one without any letter get ``und`` and score 0, as do all texts if the
    model has seen no labelled row. On a tie the language first in the alphabet wins.
    Columns of ``docs`` named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def start():
        return lambda rows: list(_score(rows[text].to_pylist(), shared.value))

    return append_columns(docs, fields, start, text, block_bytes=4 << 20)
