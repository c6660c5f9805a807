"""Benchmark passages in training documents, found by one Aho-Corasick automaton.

Texts are compared as words: A-Z in lower case, ASCII other than letters and digits
dropped. The automaton holds every run of ``window`` words of every benchmark text (a
shorter text is one run) and reads each document once. What it finds is mapped back to
words and to character offsets of the original text.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.llm.arrow import append_columns, raw_texts
from leadforge.session import checkpointed

WINDOW = 13
_CHARS_AT_ONCE = 200_000  # benchmark text in one automaton, about 150 MB in each worker
_FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_WORD = re.compile(rb"[^ ]+")

_FOUND = T.ArrayType(
    T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("item", T.StringType())])
)
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
FIELDS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", _SPANS),
        T.StructField("found", _FOUND),
    ]
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


class WindowScanner:
    """Finds the windows of benchmark items in documents."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        owners: dict[bytes, set[str | None]] = {}
        for item, text in items:
            own = words_of(text)
            for at in range(max(1, len(own) - window + 1) if own else 0):
                owners.setdefault(b" ".join(own[at : at + window]), set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for run, names in owners.items():
            # Spaces on both sides keep a run from matching inside a longer word.
            key = f" {run.decode('latin-1')} "
            self.automaton.add_word(key, (run.count(b" "), sorted(names, key=lambda x: (x is not None, x))))
        self.empty = not owners
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, str | None]]:
        """``(first word, last word, item)`` of every occurrence of every window."""
        if self.empty or not words:
            return []
        line = b" " + b" ".join(words) + b" "
        matches = list(self.automaton.iter(line.decode("latin-1")))
        if not matches:
            return []
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        lasts = (np.searchsorted(spaces, [end for end, _ in matches]) - 1).tolist()
        return [(last - more, last, item) for last, (_, (more, names)) in zip(lasts, matches) for item in names]


def _summary(text: bytes | None, n_words: int, found: list[tuple[int, int, str | None]]) -> tuple:
    """The hit words, the items and the character ranges of the original text."""
    if not found:
        return n_words, 0, [], [], []
    edges = np.zeros(n_words + 1, np.int64)
    for first, last, _ in found:
        edges[first] += 1
        edges[last + 1] -= 1
    hit = np.cumsum(edges) > 0  # the last place is after the text and never hit
    places = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
    turns = np.flatnonzero(np.diff(np.concatenate([[False], hit])))
    spans = []
    for first, end in zip(turns[::2], turns[1::2]):
        start = len(text[: places[first][0]].decode())
        spans.append({"start": start, "end": start + len(text[places[first][0] : places[end - 1][1]].decode())})
    items = sorted({item for _, _, item in found if item is not None})
    return n_words, int(hit.sum()), items, spans, [dict(zip(("first", "last", "item"), f)) for f in found]


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """``docs`` with the benchmark windows that occur in each whole text.

    New columns: ``n_words``; ``n_hit``, the words inside any occurrence; ``items``, the
    sorted ids (as text) of the items found; ``spans``, the hit ranges as character offsets
    of the original text; ``found``, each occurrence with its first and last word. Columns
    of these names are replaced. A null or empty text has no words and no hits. Benchmark
    rows without words match nothing; a row with a null id gives hits but no item.
    Repeated benchmark rows count once.

    A benchmark is small and one automaton holds it. Above ``_CHARS_AT_ONCE`` characters
    it is split into several, and the documents are read once for each.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text")).dropna(subset="text").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _CHARS_AT_ONCE
    for part in range(parts):
        chosen = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else items
        shared = docs.sparkSession.sparkContext.broadcast([(r["item"], bytes(r["text"])) for r in chosen.collect()])
        if part:
            docs = docs.transform(checkpointed).withColumnRenamed("found", "found_before")
        docs = append_columns(docs, FIELDS, _scanner(shared, text, window), text)
        docs = docs.drop("found_before") if part else docs
    return docs


def _scanner(shared, text: str, window: int):
    def start():
        scanner = WindowScanner(shared.value, window)

        def scan(rows: pa.RecordBatch) -> list:
            texts = raw_texts(rows, text)
            before = rows["found_before"].to_pylist() if "found_before" in rows.schema.names else repeat([])
            out = []
            for own, earlier in zip(texts, before):
                words = words_of(own)
                found = scanner.find(words) + [(f["first"], f["last"], f["item"]) for f in earlier]
                out.append(_summary(own, len(words), found))
            return list(zip(*out))

        return scan

    return start


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """True when benchmark windows cover at least a twentieth of a document's words."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))
