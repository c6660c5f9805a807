"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Two fingerprints that differ in at most ``d`` bits agree up to
``d // 2`` bits in one of their two 32-bit halves. Every fingerprint is therefore stored
under both halves, and looks up all halves within that small distance of its own. Each
match is verified on the whole fingerprint. Equal fingerprints are grouped before, so a
text copied many times is looked up once, and its copies are spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.llm.arrow import append_columns, raw_texts
from leadforge.operators.components import connected_components
from leadforge.operators.skew import hot_keys, join_per_key
from leadforge.session import checkpointed

_SEGMENT_BITS = 32
_SHINGLES_AT_ONCE = 1 << 18
# Which of the eight bits are set in each of the 256 byte values, highest bit first.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of one UTF-8 text.

    Words are split at ASCII white space, A-Z in lower case. A bit is set if it is set in
    over half of the XXH64 hashes of all word shingles, repeats included. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    counts = np.zeros(64, np.int64)
    for first in range(0, total, _SHINGLES_AT_ONCE):
        n = min(_SHINGLES_AT_ONCE, total - first)
        parts = (words[first + k : first + k + n] for k in range(size))
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*parts)), repeat(seed))
        octets = np.fromiter(hashes, dtype=">u8", count=n).view(np.uint8).reshape(n, 8)
        values = np.bincount((octets + np.arange(0, 2048, 256)).ravel(), minlength=2048)
        counts += (values.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (bigint); a null text counts as empty."""

    def start():
        return lambda rows: [[fingerprint(t, shingle_words, seed) for t in raw_texts(rows, text)]]

    return append_columns(docs, T.StructType([T.StructField("fingerprint", T.LongType())]), start, text)


def _ball(bits: int, radius: int) -> Iterable[int]:
    """All ``bits``-wide masks with at most ``radius`` bits set."""
    for k in range(radius + 1):
        for places in combinations(range(bits), k):
            yield sum(1 << p for p in places)


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(left, right)`` of nodes whose different fingerprints are at most
    ``max_distance`` bits apart; a pair may come twice.

    ``prints`` has one row per fingerprint: ``fingerprint`` and ``node``.
    """
    halves = [F.col("fingerprint").bitwiseAND((1 << _SEGMENT_BITS) - 1), F.shiftrightunsigned("fingerprint", _SEGMENT_BITS)]
    # The segment's number stands above its value, so both segments share one join.
    keys = F.array(*[h.bitwiseOR(F.lit(k << _SEGMENT_BITS)) for k, h in enumerate(halves)])
    stored = prints.select(F.explode(keys).alias("key"), F.col("fingerprint").alias("right_print"), F.col("node").alias("right"))
    masks = F.array(*[F.lit(m).cast("bigint") for m in _ball(_SEGMENT_BITS, max_distance // 2)])
    # Of two segments that differ, only the smaller one looks up the larger one.
    near = F.flatten(F.transform(keys, lambda own: F.filter(F.transform(masks, lambda m: own.bitwiseXOR(m)), lambda key: key >= own)))
    asked = prints.select(F.explode(near).alias("key"), F.col("fingerprint").alias("left_print"), F.col("node").alias("left"))
    apart = F.bit_count(F.col("left_print").bitwiseXOR(F.col("right_print")))
    return asked.join(stored, "key").filter((apart > 0) & (apart <= max_distance)).select("left", "right")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", max_distance: int = 3, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over such links, the own id included.
    Documents without words all have fingerprint zero and are linked like any others.
    Repeated rows keep their own output rows. A row with a null id gets the component of
    its fingerprint, which is null if no row of that component has an id. Other columns
    of ``docs`` are not read.
    """
    own = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    prints = with_fingerprints(own, "text", shingle_words, seed).select("id", "fingerprint").transform(checkpointed)
    sizes = prints.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count("*").alias("copies")).transform(checkpointed)
    groups = sizes.filter("node is not null").drop("copies")
    found = connected_components(fingerprint_links(groups, max_distance), "left", "right")
    classes = groups.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    classified = join_per_key(prints, classes, ["fingerprint"], hot_keys(sizes, ["fingerprint"], "copies"), "left")
    return classified.select(F.col("id").alias(id_col), "fingerprint", "component_id")
