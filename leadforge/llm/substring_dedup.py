"""Removal of word runs that already occur in an earlier document.

A window is a run of ``window`` words. Two passes over the texts find the repeated ones:

1. A count-min sketch of the corpus. Neighbouring windows share their smallest 8-word run
   (their leader), so a leader is counted once for all of them; equal windows have equal
   leaders, so a leader's count is never below the count of its windows. Each task sends
   the cells it has touched, and the merged sketch keeps one bit per cell: touched twice.
2. Only windows whose leader is estimated as repeated are grouped, by a 128-bit hash of
   their words, to find the first document of each.

The sketch has a fixed size, so it can be broadcast. On a corpus far larger than the
sketch it lets more windows through to the exact pass; it never hides a repeated one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.llm.arrow import append_columns, blocks, raw_texts

WINDOW = 13
_LEADER_WORDS = 8
_ROWS = 2
_CELL_BITS = 28  # cells in a row of the sketch; both rows take 64 MB as bits
_PAGE_BITS = 16
_PAGES = 1 << (_CELL_BITS - _PAGE_BITS)
_AT_ONCE = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio as a 64-bit fraction
_ROW_STEPS = (np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))  # odd multipliers of the two rows


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each word, as two rows."""
    digests = b"".join(map(xxhash.xxh3_128_digest, words))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words."""
    n = hashes.shape[-1] - length + 1
    total = np.zeros((*hashes.shape[:-1], n), np.uint64)
    for k in range(length):
        total = (total ^ (total >> np.uint64(29))) * _STEP + hashes[..., k : k + n]
    return total


def _leaders(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest short run in each window."""
    short = min(_LEADER_WORDS, window)
    runs = _runs(hashes[0], short)
    n = hashes.shape[1] - window + 1
    smallest = runs[:n]
    for k in range(1, window - short + 1):
        smallest = np.minimum(smallest, runs[k : k + n])
    return smallest


def _cells(leaders: np.ndarray, row: int) -> np.ndarray:
    mixed = (leaders ^ (leaders >> np.uint64(31))) * _ROW_STEPS[row]
    return (mixed >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def repeat_sketch(texts: DataFrame, window: int) -> np.ndarray:
    """The merged sketch of a ``text`` column: per row one bit for every cell touched twice."""

    def touch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def pages() -> pa.RecordBatch:
            numbers, offsets = [], []
            for row in range(_ROWS):
                cells = np.sort(_cells(np.concatenate(held), row))
                # Two touches say as much as a thousand.
                cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[: len(cells)]]
                page = cells >> _PAGE_BITS
                cuts = np.flatnonzero(np.diff(page)) + 1
                numbers += (page[np.concatenate([[0], cuts])] + row * _PAGES).tolist()
                low = (cells & ((1 << _PAGE_BITS) - 1)).astype("<u2")
                ends = [0, *(2 * cuts).tolist(), 2 * len(low)]
                packed = low.tobytes()
                offsets += [packed[a:b] for a, b in zip(ends, ends[1:])]
            return pa.RecordBatch.from_pydict({"page": pa.array(numbers, pa.int32()), "cells": offsets})

        for batch in batches:
            for part in blocks(batch, "text"):
                for text in raw_texts(part, "text"):
                    words = text.split() if text else []
                    if len(words) >= window:
                        leaders = _leaders(_word_hashes(words), window)
                        held.append(leaders[np.concatenate([[True], leaders[1:] != leaders[:-1]])])
                        size += len(held[-1])
                        if size >= _AT_ONCE:
                            yield pages()
                            held, size = [], 0
        if held:
            yield pages()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = -1, np.zeros(0, bool), np.zeros(0, bool)

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"page": pa.array([current], pa.int32()), "bits": [np.packbits(twice).tobytes()]})

        for batch in batches:
            for page, packed in zip(batch["page"].to_pylist(), batch["cells"].to_pylist()):
                if page != current:
                    if twice.any():
                        yield bits()
                    current, once, twice = page, np.zeros(1 << _PAGE_BITS, bool), np.zeros(1 << _PAGE_BITS, bool)
                cells = np.frombuffer(packed, "<u2")
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        if twice.any():
            yield bits()

    touched = texts.mapInArrow(touch, "page int, cells binary")
    merged = touched.repartition("page").sortWithinPartitions("page").mapInArrow(merge, "page int, bits binary")
    sketch = np.zeros((_ROWS * _PAGES, (1 << _PAGE_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return sketch.reshape(_ROWS, -1)


def _maybe_repeated(leaders: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    hit = np.ones(len(leaders), bool)
    for row in range(_ROWS):
        cells = _cells(leaders, row)
        hit &= (sketch[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
    return hit


def repeated_windows(docs: DataFrame, sketch: np.ndarray, window: int) -> DataFrame:
    """``(id, starts)``: the first words of all windows that also start in a document with a
    smaller id. ``docs`` has ``id`` (bigint) and ``text``; rows with a null id take no part."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    schema = "key1 bigint, key2 bigint, id bigint, start int, earlier bigint"

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0

        def rows() -> pa.RecordBatch:
            (key1, key2), ids, starts = (np.concatenate(x, axis=-1) for x in zip(*held))
            order = np.lexsort((ids, key2, key1))
            key1, key2, ids, starts = key1[order], key2[order], ids[order], starts[order]
            fresh = np.concatenate([[True], (key1[1:] != key1[:-1]) | (key2[1:] != key2[:-1])])
            first = ids[np.maximum.accumulate(np.where(fresh, np.arange(len(ids)), 0))]
            # A window with an earlier document in this task is settled. It gets a key of its
            # own, so that a window copied very often doesn't meet in one place.
            settled = first < ids
            key2 = np.where(settled, (ids.astype(np.uint64) * _STEP) ^ starts.astype(np.uint64), key2)
            return pa.RecordBatch.from_pydict(
                {"key1": key1.view(np.int64), "key2": key2.view(np.int64), "id": ids, "start": starts, "earlier": pa.array(first, mask=~settled)}
            )

        for batch in batches:
            for part in blocks(batch, "text"):
                for number, text in zip(part["id"].to_pylist(), raw_texts(part, "text")):
                    words = text.split() if text and number is not None else []
                    if len(words) < window:
                        continue
                    hashes = _word_hashes(words)
                    starts = np.flatnonzero(_maybe_repeated(_leaders(hashes, window), shared.value))
                    if len(starts):
                        held.append((_runs(hashes, window)[:, starts], np.full(len(starts), number), starts.astype(np.int32)))
                        size += len(starts)
                        if size >= _AT_ONCE:
                            yield rows()
                            held, size = [], 0
        if held:
            yield rows()

    found = docs.mapInArrow(candidates, schema)
    first = F.min("id").over(Window.partitionBy("key1", "key2"))
    return (
        found.withColumn("first", F.coalesce("earlier", first))
        .filter("first < id")
        .groupBy("id")
        .agg(F.collect_list("start").alias("starts"))
    )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``(id, kept_text, n_words, n_removed)`` for every row of ``docs``.

    Words are split at ASCII white space and compared as they are. A word goes if any
    window that covers it also starts in a document with a smaller id, judged on the texts
    as given; ``kept_text`` joins the others by single spaces. Texts with fewer words than
    a window, and rows with a null id, lose nothing; a null text has no words. Rows that
    share an id count as one document. Other columns of ``docs`` are not read.
    """
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))
    repeats = repeated_windows(own, repeat_sketch(own.select("text"), window), window)
    fields = T.StructType([T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def keep(rows: pa.RecordBatch) -> list:
        kept, totals, removed = [], [], []
        for data, starts in zip(raw_texts(rows, "text"), rows["starts"]):
            words = data.split() if data else []
            gone = np.zeros(len(words) + 1, np.int64)
            if starts.is_valid:
                at = starts.values.to_numpy()
                at = at[at + window <= len(words)]
                np.add.at(gone, at, 1)
                np.add.at(gone, at + window, -1)
                gone = np.cumsum(gone)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            kept.append(b" ".join(words).decode())
            totals.append(len(gone) - 1)
            removed.append(len(gone) - 1 - len(words))
        return [kept, totals, removed]

    joined = own.join(repeats, "id", "left")
    return append_columns(joined, fields, lambda: keep).select(F.col("id").alias(id_col), *fields.names)
