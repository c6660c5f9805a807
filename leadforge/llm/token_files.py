"""Compressed token files: adaptive context mixing and range coding of token ids.

A file row holds whole documents' ids, numbered by frequency, and these frequencies. They
are cut into blocks that are coded independently, each from a fresh model and with a
checksum. For every id, the ids last seen after the same two ids and after the same one id
are predicted. Their past success weighs them against each other and against the row's
plain id frequencies, and the mixed prediction drives a range coder.

All blocks of a row are coded side by side: each step handles one id of every block in
numpy, which is why the model and the coder below work on arrays of blocks. They select by
multiplying with truth values, since numpy's ``where`` is several times slower on mixed ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.llm.arrow import blocks
from leadforge.llm.bpe import PairEncoder

BLOCK_IDS = 2048
ROW_IDS = 1 << 22
_MIX_BITS = 12
_MIX = np.int32(1 << _MIX_BITS)
_CONTEXT_BITS = 8
_TOP_BITS, _WORD_BITS = 48, 16
_LEAST_RANGE = 1 << _TOP_BITS - _WORD_BITS
# What a guess's confidence changes by: after a miss with confidence 0 to 3, and after a hit.
_CONFIDENCE = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)
_FILE_TYPES = {
    "part": pa.int32(),
    "first": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "sizes": pa.list_(pa.int64()),
    "vocabulary": pa.binary(),
    "frequencies": pa.binary(),
    "block_ids": pa.int32(),
    "blocks": pa.list_(pa.binary()),
    "checksums": pa.list_(pa.int64()),
}
FILE_SCHEMA = (
    "part int, first bigint, doc_ids array<bigint>, sizes array<bigint>, vocabulary binary, "
    "frequencies binary, block_ids int, blocks array<binary>, checksums array<bigint>"
)


class _RangeCoder:
    """One range coder per block, with 48-bit bounds and 16-bit output. Given ``words``, it decodes.

    ``words`` has a column for each block. ``low`` is the range's lower end, or when decoding
    how far the code lies above it.
    """

    def __init__(self, n: int, words: np.ndarray | None = None, room: int = 0):
        self.n, self.decodes = n, words is not None
        self.range = np.full(n, (1 << _TOP_BITS) - 1)
        self.at = np.arange(n)
        self.low = np.zeros(n, np.int64)
        self.words = words.ravel() if self.decodes else np.zeros(n * room, np.int32)
        if self.decodes:
            for word in words[:3]:
                self.low = self.low << _WORD_BITS | word
            self.at += 3 * n

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Go to the part of the range that stands for a symbol."""
        (np.subtract if self.decodes else np.add)(self.low, start, out=self.low)
        self.range = size

    def shift(self) -> None:
        """Make narrow ranges wide again by moving a word out, or in when decoding."""
        some = np.flatnonzero(self.range < _LEAST_RANGE)
        while len(some):
            at, low, size = self.at[some], self.low[some], self.range[some] << _WORD_BITS
            if self.decodes:
                self.low[some] = low << _WORD_BITS | self.words.take(at, mode="clip")
            else:
                self.words[at] = low >> _TOP_BITS - _WORD_BITS  # may hold a carry above its 16 bits
                self.low[some] = (low & _LEAST_RANGE - 1) << _WORD_BITS
            self.at[some], self.range[some] = at + self.n, size
            some = some[size < _LEAST_RANGE]

    def finish(self) -> list[bytes]:
        for _ in range(3):
            self.words[self.at] = self.low >> _TOP_BITS - _WORD_BITS
            self.low = (self.low & _LEAST_RANGE - 1) << _WORD_BITS
            self.at += self.n
        sizes = self.at // self.n
        words = self.words[: sizes.max() * self.n].reshape(-1, self.n)
        while (carry := words >> _WORD_BITS).any():
            words &= (1 << _WORD_BITS) - 1
            words[:-1] += carry[1:]
        return [own[:size].tobytes() for own, size in zip(np.ascontiguousarray(words.T.astype("<u2")), sizes)]


class _Guesses:
    """For each block the id last seen in a context, and how often such guesses were right."""

    def __init__(self, n: int):
        self.base = np.arange(n) << _CONTEXT_BITS
        self.table = np.zeros(n << _CONTEXT_BITS, np.int32)  # id and, in two bits, confidence
        self.right = np.tile(np.array([2000, 16000, 32000, 48000], np.int32), n)  # of 65,536, by confidence
        self.row = np.arange(n) * 4

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The guesses and their weights, out of ``_MIX``."""
        self.slot = self.base + (context & ((1 << _CONTEXT_BITS) - 1))
        self.entry = self.table.take(self.slot, mode="clip")
        self.sure = self.entry & 3
        self.place = self.row + self.sure
        self.trust = self.right.take(self.place, mode="clip")
        self.guess = self.entry >> 2
        return self.guess, self.trust >> 16 - _MIX_BITS

    def learn(self, symbol: np.ndarray) -> None:
        hit = (self.guess == symbol).astype(np.int32)
        fresh = (self.sure == 0) * ((symbol << 2) - self.entry)  # an unsure guess gives way
        self.table[self.slot] = self.entry + fresh + _CONFIDENCE.take(self.sure + 4 * hit, mode="clip")
        # Goes a sixteenth of the way to 61,000 or 600, so that every prediction keeps some weight.
        self.right[self.place] = self.trust - (self.trust - 600 >> 4) + hit * 3775


def _code_blocks(coder: _RangeCoder, length: int, counts: np.ndarray, symbols: np.ndarray | None) -> np.ndarray:
    """Encode ``symbols`` (blocks x length), or decode and return them; ``counts`` are their frequencies."""
    n, alphabet = coder.n, np.int32(len(counts))
    bits = max(16, len(counts).bit_length() + 1)
    sums = np.cumsum(counts, dtype=np.int64)
    limits = np.append(0, np.arange(1, alphabet + 1) + sums * ((1 << bits) - len(counts)) // sums[-1])
    found = np.repeat(np.arange(alphabet, dtype=np.int32), np.diff(limits))
    # After the last symbol comes the whole range, for ids that were guessed.
    starts, sizes = np.append(limits[:-1], 0), np.append(np.diff(limits), 1 << bits)

    out = np.zeros((length, n), np.int32) if symbols is None else np.ascontiguousarray(symbols.T, np.int32)
    second, first = _Guesses(n), _Guesses(n)
    last = before = np.zeros(n, np.int32)
    for step in range(length):
        two, share = second.look((last * 40503 + before * 30011) >> 5)
        one, rest = first.look(last)
        rest = ((_MIX - share) * rest >> _MIX_BITS) * (one != two)
        # The range is divided among the guess by two ids, the guess by one, and all ids.
        unit = coder.range >> _MIX_BITS
        if symbols is None:
            missed, plain = coder.low >= unit * share, coder.low >= unit * (share + rest)
        else:
            symbol = out[step]
            missed = symbol != two
            plain = missed & (symbol != one)
        size = share + missed * (rest - share) + plain * (_MIX - share - 2 * rest)
        coder.narrow(unit * (missed * share + plain * rest), unit * size)
        unit = coder.range >> bits
        if symbols is None:
            symbol = two + missed * (one - two)
            symbol += plain * (found.take((coder.low / unit).astype(np.int64), mode="clip") - symbol)
            out[step] = symbol
        chosen = alphabet + plain * (symbol - alphabet)
        coder.narrow(unit * starts.take(chosen, mode="clip"), unit * sizes.take(chosen, mode="clip"))
        coder.shift()
        second.learn(symbol)
        first.learn(symbol)
        last, before = symbol, last
    return out.T


def encode_ids(ids: np.ndarray) -> dict:
    """The vocabulary, blocks and checksums of a row of ids below 2**24."""
    counts = np.bincount(ids)
    vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    number = np.zeros(len(counts), np.int64)
    number[vocabulary] = np.arange(len(vocabulary))
    length = max(1, min(BLOCK_IDS, len(ids)))
    n = -(-len(ids) // length)
    padded = np.zeros(n * length, np.int64)
    padded[: len(ids)] = number[ids]
    coder = _RangeCoder(n, room=2 * length + 3)  # an id takes two words at most
    _code_blocks(coder, length, counts[vocabulary], padded.reshape(n, length))
    packed = ids.astype("<u4").tobytes()
    return {
        "vocabulary": vocabulary.astype("<u4").tobytes(),
        "frequencies": counts[vocabulary].astype("<u4").tobytes(),
        "block_ids": length,
        "blocks": coder.finish(),
        "checksums": [zlib.crc32(packed[at : at + 4 * length]) for at in range(0, len(packed), 4 * length)],
    }


def decode_ids(row: dict, total: int) -> np.ndarray:
    """The ids of a row; raises ``ValueError`` if a block doesn't match its checksum."""
    vocabulary, length, n = np.frombuffer(row["vocabulary"], "<u4"), row["block_ids"], len(row["blocks"])
    words = np.zeros((n, max(map(len, row["blocks"])) // 2), np.int32)
    for own, block in zip(words, row["blocks"]):
        own[: len(block) // 2] = np.frombuffer(block, "<u2")
    coder = _RangeCoder(n, np.ascontiguousarray(words.T))
    numbers = _code_blocks(coder, length, np.frombuffer(row["frequencies"], "<u4"), None).ravel()[:total]
    ids = vocabulary[np.minimum(numbers, len(vocabulary) - 1)]
    packed = ids.tobytes()
    for k, checksum in enumerate(row["checksums"]):
        if zlib.crc32(packed[4 * k * length : 4 * (k + 1) * length]) != checksum:
            raise ValueError(f"block {k} of a token file row is damaged")
    return ids


def write_token_files(docs: DataFrame, path: str, settings: dict, end_id: int, id_col: str = "doc_id", text: str = "text") -> None:
    """Write every document's ids and ``end_id`` to a new folder, in ascending order of document ids.

    The texts are range-partitioned by id and encoded where they land, so each file covers
    a range of ids. Null ids come first; a null text has the end id alone. Rows with the
    same id all stay. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(settings)
    end = np.uint32(end_id).tobytes()
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = PairEncoder(shared.value), TaskContext.get().partitionId()
        numbers: list[int | None] = []
        texts: list[bytes] = []
        first = held = 0

        def row() -> pa.RecordBatch:
            made = {"part": part, "first": first, "doc_ids": numbers, "sizes": [len(t) // 4 for t in texts]}
            made |= encode_ids(np.frombuffer(b"".join(texts), "<u4").astype(np.int64))
            return pa.RecordBatch.from_pydict({name: pa.array([made[name]], kind) for name, kind in _FILE_TYPES.items()})

        for batch in batches:
            for some in blocks(batch, "text"):
                for number, ids in zip(some["id"].to_pylist(), encoder.encode(some["text"])):
                    numbers.append(number)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= ROW_IDS:
                        yield row()
                        numbers, texts, first, held = [], [], first + held, 0
        if texts:
            yield row()

    ordered = own.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, token_ids)`` of every document in a folder of token files.

    ``token_ids`` are packed as little-endian unsigned 32-bit integers, the end id
    included; ``start`` counts the ids of all documents before it.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                packed = decode_ids(row, int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(np.full(len(ends), row["part"], np.int32)),
                        "id": pa.array(row["doc_ids"], pa.int64()),
                        "within": starts + row["first"],
                        "token_ids": [packed[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
                    }
                )

    decoded = rows.mapInArrow(decode, "part int, id bigint, within bigint, token_ids binary")
    sizes = rows.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each file written, so this side stays small whatever the files hold.
    offsets = F.broadcast(sizes.select("part", before.alias("before")))
    return decoded.join(offsets, "part").select(F.col("id").alias(id_col), (F.col("before") + F.col("within")).alias("start"), "token_ids")
