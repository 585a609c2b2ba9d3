"""Repeated word windows, found by matching statistics over a compressed FM-index.

See ``repeats`` for how pieces of text reach their shard.  There, the pieces'
words are indexed: the Burrows-Wheeler transform of the shard is stored as a
wavelet matrix, one bit vector for each bit of a word's number, packed into
64-bit blocks with a count per block.  The documents' pieces are then streamed
against the index by backward search, all windows at once, one word further at
each step.  A window whose search interval still holds several suffixes after
all its words is repeated; windows with the same interval are equal.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from fencepost.llm.repeats import cut_documents, repeated_spans, rows_of
from fencepost.llm.suffixes import ranked_by_doubling
from fencepost.llm.texts import numbered
from fencepost.sources.tables import table

LENGTH = 20
ANCHOR = 4


class WaveletMatrix:
    """Rank queries over a sequence of numbers, in one packed bit vector per bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, -len(ones) % 64 + 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]).astype(np.int32)
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` ends up below the last level; the difference of two such places counts ``value`` between them."""
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            low = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(low)
            at = np.where(value >> bit & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """Backward search over a text of word numbers, in which 0 separates pieces and is never searched for."""

    def __init__(self, text: np.ndarray):
        # What stands before the first suffix is the last word, as if the text were a ring.  A separator at the
        # end keeps that from being counted as a word that the text's beginning follows.
        text = np.append(text, 0)
        order = ranked_by_doubling(text)
        self.size = len(text)
        self.bits = max(1, int(text.max()).bit_length())
        self.matrix = WaveletMatrix(text[order - 1], self.bits)
        counts = np.bincount(text)
        self.starts = np.cumsum(counts) - counts
        numbers = np.arange(len(counts))
        self.origin = self.matrix.rank(numbers, np.zeros(len(counts), np.int64))

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes that start with ``word`` and go on as those in [low, high)."""
        shift = self.starts[word] - self.origin[word]
        return self.matrix.rank(word, low) + shift, self.matrix.rank(word, high) + shift

    def matches(self, text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """For windows of ``text`` that end at ``ends``: the start of their interval, or -1 where it holds one suffix."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        open_ = np.arange(len(ends))
        for back in range(1, length + 1):
            low[open_], high[open_] = self.extend(text[ends[open_] - back], low[open_], high[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        result = np.full(len(ends), -1)
        result[open_] = low[open_]
        return result


def word_units(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the batch's words in a row, and where each text's words end."""
    digest, hashes, ends, total = xxhash.xxh64_intdigest, [np.zeros(0, np.uint64)], [], 0
    for text in texts:
        words = text.as_py().split()
        hashes.append(np.array([digest(w) for w in words], np.uint64))
        total += len(words)
        ends.append(total)
    units = np.concatenate(hashes)
    return units | np.uint64(1), np.array(ends, np.int64), units


def word_pieces(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]


def earlier_windows(texts: list[bytes], uid: np.ndarray, start: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each window of each piece, whether the same words start earlier in this shard."""
    words = b" \n ".join(texts).split(b" ")
    numbers: dict[bytes, int] = {b"\n": 0}
    text = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    begins = np.concatenate([[0], np.flatnonzero(text == 0) + 1])
    inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    group = FMIndex(text).matches(text, np.repeat(begins, windows) + inner + length, length)
    own, place = np.repeat(uid, windows), np.repeat(start, windows) + inner
    order = np.lexsort((place, own, group))
    order = order[group[order] >= 0]
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    source = order[np.repeat(first, np.diff(first, append=len(order)))]
    earlier = np.zeros(len(group), bool)
    earlier[order] = (own[source] != own[order]) | (place[source] != place[order])
    return earlier


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """(words, words removed, the words left joined by single spaces)."""
    words = text.split()
    kept, last = [], 0
    for low, high in spans:
        kept += words[last:low]
        last = high
    kept += words[last:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", digest_only: bool = False) -> DataFrame:
    """Every document without the words that a repeated ``length``-word window covers.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept`` (the words
    left, as bytes), or its SHA-256 ``kept_sha256`` with ``digest_only``.  The
    first occurrence in the order of ids stays.  Null texts have no words.
    Rows with null or repeated ids are documents of their own, in the order of
    id and text.
    """
    rows = rows_of(numbered(docs.select(id_col, text_col), id_col, text_col), id_col, text_col)
    found = repeated_spans(rows.select("_uid", "data"), length, ANCHOR, word_units, word_pieces, lambda *pieces: earlier_windows(*pieces, length))

    def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple:
        *counts, left = without(text, spans)
        return (*counts, sha256(left).hexdigest() if digest_only else left)

    kind = rows.schema["id"].dataType.simpleString()
    kept = "kept_sha256 string" if digest_only else "kept binary"
    return cut_documents(rows, found, cut, f"id {kind}, n_words long, n_removed long, {kept}").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is removed of it and a digest of what is left."""
    return without_repeats(table(spark, folder, "documents"), digest_only=True)
