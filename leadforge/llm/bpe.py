"""Byte-pair encoding and decoding of whole texts.

Texts are taken in blocks. Arrow splits a block at white space and numbers its distinct
pieces, so that each is split into words once and each distinct word is encoded once. The
symbols of all words lie in one array, and each step merges the pair of lowest rank in
every word: a block costs as many steps as its longest chain of merges, not one per word.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.llm.arrow import append_columns

ID_BYTES = 4
# Unicode white space, which separates words in every text.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ONLY_ARROW_SPACE = "[\\x1c-\\x1f]"  # Arrow's splitting takes these for white space too


def read_tokenizer(spark: SparkSession, path: str) -> dict:
    """The settings in a tokenizer's JSON file, read on the driver from any path Spark reads."""
    if "://" in path:
        return json.loads(spark.read.text(path, wholetext=True).first()[0])
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _joined(parts: pa.LargeBinaryArray, offsets: np.ndarray | pa.Array) -> pa.LargeBinaryArray:
    """Each run of parts between two offsets as one binary."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts), pa.scalar(b"", parts.type))


class PairEncoder:
    """Encodes and decodes texts by the vocabulary and merges of a tokenizer's settings.

    The tokenizer must be a byte-level BPE that drops white space and may mark word ends.
    """

    def __init__(self, settings: dict):
        model = settings["model"]
        steps = settings["normalizer"]["normalizers"]
        kinds = [s["type"] for s in steps]
        if model["type"] != "BPE" or not set(kinds) <= {"NFC", "Lowercase", "Replace"} or settings["decoder"]:
            raise ValueError("only byte-level BPE tokenizers without a decoder are supported")
        self.nfc, self.lower = "NFC" in kinds, "Lowercase" in kinds
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile("\n|" + split.replace("\\s", _SPACE)).findall
        self.find_chunks = regex.compile(f"[^{_SPACE}]+").findall

        vocab = model["vocab"]
        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        names = {i: t for t, i in [*vocab.items(), *added.items()]}
        self.tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.special = added
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")").split if added else None

        # Bytes that are not printable stand in the vocabulary as the characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = [chr(b if b in printable else next(others)) for b in range(256)]
        end = model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + end] for c in letters])

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        codes = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in pairs])
        self.rank = np.argsort(codes, kind="stable")
        self.codes = codes[self.rank]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each symbol at ``at`` with the next one of its word; the number of merges if none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        code = symbols[at] * len(self.tokens) + symbols[after]
        found = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        real = (self.codes[found] == code) & (word[at] == word[after]) & (after > at)
        return np.where(real, self.rank[found], len(self.codes))

    def _encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The packed ids of each word; a line end has none, and a special token follows a space."""
        sizes = pc.binary_length(words).to_numpy()
        octets = np.frombuffer(words.buffers()[2], np.uint8, sizes.sum())
        last = np.cumsum(sizes) - 1
        symbols, word = self.inner[octets], np.repeat(np.arange(len(words)), sizes)
        symbols[last] = self.final[octets[last]]
        real = octets != ord("\n")
        for token, number in self.special.items():
            at = words.index(" " + token).as_py()
            if at >= 0:
                symbols[last[at]] = number
                real[last[at] - sizes[at] + 1 : last[at]] = False
        symbols, word = symbols[real], word[real]
        ranks = self._ranks(symbols, word, np.arange(len(symbols)))
        done = [(word[:0], symbols[:0])]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            left = lowest < len(self.codes)
            done.append((word[~left], symbols[~left]))
            at = np.flatnonzero(left & (ranks == lowest))
            # In a run like "aaaa" every second place is taken, from the left.
            number = np.arange(len(at))
            fresh = np.diff(at, prepend=-2) != 1
            at = at[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            left[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            symbols, word, ranks, changed = symbols[left], word[left], ranks[left], np.flatnonzero(changed[left])
            ranks[changed] = self._ranks(symbols, word, changed)

        word, symbols = (np.concatenate(parts) for parts in zip(*done))
        packed = symbols[np.argsort(word, kind="stable")].astype("<u4")
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * ID_BYTES
        buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """The pieces of each text between white space; some may be empty."""
        if pc.any(pc.match_substring_regex(texts, _ONLY_ARROW_SPACE)).as_py():
            return pa.array([self.find_chunks(t or "") for t in texts.to_pylist()], pa.list_(pa.string()))
        return pc.utf8_split_whitespace(texts)

    def _words(self, text: str) -> list[str]:
        """The words and line ends of a text, and its special tokens with a space before them."""
        out: list[str] = []
        for part in self.split_special(text) if self.split_special else [text]:
            if part in self.special:
                out.append(" " + part)
                continue
            part = unicodedata.normalize("NFC", part) if self.nfc else part
            # Only a sigma's lower-case form depends on its neighbours in Python, and must not here.
            out += self.words(part.replace("Σ", "σ").lower() if self.lower else part)
        return out

    def encode(self, texts: pa.StringArray | list[str | None]) -> list[bytes]:
        """The ids of each text, packed; a null text is empty."""
        chunks = self._chunks(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        pieces = chunks.flatten().dictionary_encode()
        if not len(pieces):
            return [b""] * len(texts)
        # One piece on each line.
        words = pa.array(self._words("\n".join(pieces.dictionary.to_numpy(zero_copy_only=False)) + "\n")).dictionary_encode()
        ends = np.flatnonzero(words.indices.to_numpy() == words.dictionary.index("\n").as_py()) + 1
        ids = _joined(self._encode_words(words.dictionary).take(words.indices), np.append(0, ends))
        return _joined(ids.take(pieces.indices), chunks.offsets).to_pylist()

    def decode(self, packed: bytes) -> str:
        """The tokens' texts joined by spaces, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def with_token_ids(docs: DataFrame, settings: dict, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: the whole text's ids as little-endian unsigned 32-bit
    integers in one binary, empty for a null or blank text. A column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def start():
        encoder = PairEncoder(shared.value)
        return lambda rows: [encoder.encode(rows[text])]

    return append_columns(docs, T.StructType([T.StructField("token_ids", T.BinaryType())]), start, text, block_bytes=8 << 20)


def with_decoded_text(encoded: DataFrame, settings: dict, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the packed ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(settings)

    def start():
        encoder = PairEncoder(shared.value)
        return lambda rows: [[encoder.decode(ids or b"") for ids in rows[token_ids].to_pylist()]]

    return append_columns(encoded, T.StructType([T.StructField("decoded", T.StringType())]), start, token_ids)


def n_tokens(token_ids: str = "token_ids"):
    """How many ids a packed column holds."""
    return (F.octet_length(token_ids) / ID_BYTES).cast("bigint")
