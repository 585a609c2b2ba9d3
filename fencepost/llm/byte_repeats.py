"""Exact repeats of byte strings, cut by suffix arrays.

See ``repeats`` for how pieces of text reach their shard.  There, a suffix
array is built by induced sorting, and the permuted common prefixes tell which
neighbouring suffixes share a whole window.  The windows of such a group are
equal; all but the first are repeats.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fencepost.llm.repeats import cut_documents, repeated_spans, rows_of
from fencepost.llm.suffixes import common_prefixes, suffix_array
from fencepost.llm.texts import numbered
from fencepost.sources.tables import table

LENGTH = 100
ANCHOR = 32
#: A random number for each byte value, the same in every task.
BYTE_HASHES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_units(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The batch's bytes in a row: their hashes, where each text ends, and the bytes."""
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return BYTE_HASHES[raw], offsets[1:] - offsets[0], raw


def byte_pieces(text: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def earlier_windows(texts: list[bytes], uid: np.ndarray, start: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each window of each piece, whether the same bytes start earlier in this shard."""
    # UTF-8 has no byte 255, so moving all bytes up by one leaves zero free to separate pieces.
    text = np.frombuffer(b"\xff".join(texts), np.uint8) + np.uint8(1)
    order = suffix_array(text)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])[:-1]])
    at = np.repeat(begins, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    window = np.full(len(text), -1, np.int64)
    window[at] = np.arange(len(at))
    group = np.cumsum(common_prefixes(text, order)[order] < length)
    is_window = window[order] >= 0
    group, window = group[is_window], window[order][is_window]
    # Rank of each window's place in the corpus: by document, then by offset.
    place = np.repeat(start, windows) + at - np.repeat(begins, windows)
    rank = np.empty(len(at), np.int64)
    rank[np.lexsort((place, np.repeat(uid, windows)))] = np.arange(len(at))
    first = np.flatnonzero(np.diff(group, prepend=-1))
    ranks = rank[window]
    lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(group))) if len(first) else ranks
    earlier = np.zeros(len(at), bool)
    # The same place can be listed twice, with different copies; it is not earlier than itself.
    own = np.repeat(uid, windows)
    by_rank = np.empty(len(at), np.int64)
    by_rank[rank] = np.arange(len(at))
    source = by_rank[lowest]
    earlier[window] = (own[source] != own[window]) | (place[source] != place[window])
    return earlier


def without(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, int, bytes]:
    """(bytes, bytes removed, runs removed, what is left)."""
    kept, last = [], 0
    for low, high in spans:
        kept.append(text[last:low])
        last = high
    left = b"".join([*kept, text[last:]])
    return len(text), len(text) - len(left), len(spans), left


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", digest_only: bool = False) -> DataFrame:
    """Every document without the bytes that a repeated ``length``-byte string covers.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``
    (what is left, as bytes), or its SHA-256 ``kept_sha256`` with
    ``digest_only``.  The first occurrence in the order of ids stays.  Null
    texts are empty.  Rows with null or repeated ids are documents of their
    own, in the order of id and text.
    """
    rows = rows_of(numbered(docs.select(id_col, text_col), id_col, text_col), id_col, text_col)
    found = repeated_spans(rows.select("_uid", "data"), length, ANCHOR, byte_units, byte_pieces, lambda *pieces: earlier_windows(*pieces, length))

    def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple:
        *counts, left = without(text, spans)
        return (*counts, sha256(left).hexdigest() if digest_only else left)

    kind = rows.schema["id"].dataType.simpleString()
    kept = "kept_sha256 string" if digest_only else "kept binary"
    return cut_documents(rows, found, cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, {kept}").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is removed of it and a digest of what is left."""
    return without_repeats(table(spark, folder, "documents"), digest_only=True)
