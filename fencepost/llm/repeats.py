"""Repeated passages: every unit covered by a window that also starts earlier is found and cut.

A text is a row of units, bytes or words.  A window is ``length`` consecutive
units of one document.  To find equal windows across a corpus without shuffling
all of them, each window is filed under its smallest k-gram hash, its anchor.
Equal windows have equal anchors.  Neighbouring windows mostly share theirs, so
they travel together as one piece of text.

1. Every document reports its pieces as (anchor, hash, place).  No text moves.
2. Pieces whose anchor occurs only once cannot repeat and are dropped.  Copies
   of a piece are listed with the piece, so a passage that half the corpus
   shares is searched once.  A phrase in very many different surroundings would
   bring all their text under one anchor; windows with such an anchor travel one
   by one instead, each filed under its own hash.
3. The text of the pieces left is fetched and dealt to shards by anchor.  Each
   shard is searched by an exact index (see ``byte_repeats``, ``word_repeats``),
   which tells for each window where it starts first.
4. Each document gets its repeated spans back and is cut.

The first start is the one with the smallest row id, then the smallest offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.llm.texts import portions, utf8, written

MULTIPLIER = 0x9E3779B97F4A7C15
#: Units handled at once while anchors are chosen; positions within take PLACE_BITS.
PLACE_BITS = 18
#: Bytes of corpus behind one group of pieces, and behind one shard.
GROUP_BYTES = 8 << 20
#: Pieces under one anchor from which on its windows travel one by one, and bytes of corpus looked at to find such anchors.
FREQUENT, SAMPLED_BYTES = 100_000, 8 << 20
#: Copies listed with one piece; more are listed with further rows of it, in other shards.
LISTED = 5000


def gram_hashes(units: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all k-grams (k a power of two), from hashes of the units."""
    h, size, factor = units, 1, MULTIPLIER
    while size < k:
        h = h[:-size] * np.uint64(factor) + h[size:]
        factor = factor * factor % 2**64
        size *= 2
    return h ^ (h >> np.uint64(31))


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    low, size = values, 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def pieces_of(units: np.ndarray, ends: np.ndarray, length: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, first window, number of windows, anchor) of each piece.

    ``units`` holds the unit hashes of several documents in a row, ``ends``
    where each one ends.  First windows are positions in ``units``.
    """
    found, step, place = [], (1 << PLACE_BITS) - length, np.uint64((1 << PLACE_BITS) - 1)
    for low in range(0, max(0, len(units) - length + 1), step):
        part = units[low : low + step + length - 1]
        grams = gram_hashes(part, k)
        marked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
        at = (smallest(marked, length - k + 1) & place).astype(np.int64)
        starts = np.arange(low, low + len(at))
        doc = np.searchsorted(ends, starts, side="right")
        inside = starts + length <= ends[doc]
        starts, at, doc = starts[inside], at[inside], doc[inside]
        new = np.ones(len(starts), bool)
        new[1:] = (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        found.append((doc[first], starts[first], np.diff(first, append=len(starts)), grams[at[first]]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    return tuple(np.concatenate(c) for c in zip(*found))


def one_by_one(uid: np.ndarray, start: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, hash, row id, start, number of windows) of single windows with the hashes ``text``.

    Of equal windows only the first is filed under its hash.  The others start
    earlier elsewhere, which needs no search: their runs have anchor 0.
    """
    order = np.lexsort((start, uid, text))
    uid, start, text = uid[order], start[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    order = np.lexsort((start[~new], uid[~new]))
    known, at = uid[~new][order], start[~new][order]
    begins = np.ones(len(at), bool)
    begins[1:] = (known[1:] != known[:-1]) | (at[1:] != at[:-1] + 1) | (at[1:] % (1 << 15) == 0)
    first = np.flatnonzero(begins)
    none = np.zeros(len(first), np.uint64)
    filed = (text[new], text[new], uid[new], start[new], np.ones(new.sum(), np.int64))
    return tuple(np.concatenate(c) for c in zip(filed, (none, none, known[first], at[first], np.diff(first, append=len(at)))))


def by_group(group: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each group, its columns as binary arrays."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    first = np.concatenate([[0], cuts]).astype(np.int64) if len(group) else cuts
    packed = [pa.array([x.tobytes() for x in np.split(c[order], cuts)] if len(group) else [], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(group[first].astype(np.int32)), *packed], ["part", *columns])


def joined(group: pa.Table, column: str, dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(v.as_py(), dtype) for v in group.column(column)])


def repeated_pieces(group: pa.Table, shards: int) -> pa.Table:
    """Of one group of pieces, those whose anchor occurs again, each with its copies.

    Known repeats are listed with rows that are ``known``, one for each number of windows.
    """
    anchor, text, uid = joined(group, "anchor", np.uint64), joined(group, "hash", np.uint64), joined(group, "uid", np.int64)
    start, windows = joined(group, "start", np.int32), joined(group, "windows", np.uint16)
    known = anchor == 0
    order = np.flatnonzero(known)[np.argsort(windows[known], kind="stable")]
    listed = np.flatnonzero(np.diff(windows[order].astype(np.int64), prepend=-1))
    settled = [c[order][listed] for c in (uid, start, windows.astype(np.int32), (uid % shards).astype(np.int32))]
    settled_lists = [[x.tobytes() for x in np.split(c[order], listed[1:])] if len(listed) else [] for c in (uid, start)]
    anchor, text, uid, start, windows = (c[~known] for c in (anchor, text, uid, start, windows))
    order = np.lexsort((start, uid, text, anchor))
    anchor, text, uid, start, windows = (c[order] for c in (anchor, text, uid, start, windows))
    same_anchor = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
    again = same_anchor[1:] | same_anchor[:-1]
    anchor, text, uid, start, windows = (c[again] for c in (anchor, text, uid, start, windows))
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    copies = np.diff(first, append=len(anchor)) - 1
    rows = np.arange(len(first))
    slices = np.maximum(1, -(-copies // LISTED))
    of, part = np.repeat(rows, slices), np.arange(slices.sum()) - np.repeat(np.cumsum(slices) - slices, slices)
    low = first[of] + 1 + part * LISTED
    high = np.minimum(low + LISTED, first[of] + 1 + copies[of])
    shard = (((anchor[first[of]] >> np.uint64(7)) + part.astype(np.uint64)) % np.uint64(shards)).astype(np.int32)
    at = first[of]
    lists = [pa.array([*(c[a:b].tobytes() if b > a else None for a, b in zip(low, high)), *more], pa.binary()) for c, more in zip((uid, start), settled_lists)]
    columns = [np.concatenate(c) for c in zip((uid[at], start[at], windows[at].astype(np.int32), shard), settled)]
    return pa.table([*map(pa.array, columns), pa.array(np.arange(len(columns[0])) >= len(at)), *lists], names=["_uid", "start", "windows", "shard", "known", "copy_uids", "copy_starts"])


def spans(repeated: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the runs of units that the marked windows cover."""
    at = np.flatnonzero(repeated)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] > at[:-1] + length
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1] + length if len(at) else at


#: Takes the pieces' texts, their (row id, start) and their windows; says for each window of each piece, in
#: a row, whether it starts earlier in another piece.
Search = Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def frequent_anchors(docs: DataFrame, total: int, length: int, k: int, units: Callable) -> np.ndarray:
    """Anchors that, by a sample of the documents, hold ``FREQUENT`` pieces or more."""
    share = 1 + total // SAMPLED_BYTES

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, 0, GROUP_BYTES)):
            hashes, ends, _ = units(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(pieces_of(hashes, ends, length, k)[3].view(np.int64))], ["anchor"])

    sample = docs.where(F.pmod(F.xxhash64("_uid"), F.lit(share)) == 0).select("data").mapInArrow(anchors, "anchor long")
    often = sample.groupBy("anchor").count().where(F.col("count") * share >= FREQUENT).collect()
    return np.array([r["anchor"] for r in often], np.int64).view(np.uint64)


def repeated_spans(docs: DataFrame, length: int, k: int, units: Callable, piece_text: Callable, search: Search) -> DataFrame:
    """``_uid`` and ``spans``, the (start, end) pairs found in each document of ``docs`` (``_uid``, ``data``).

    ``units(data, offsets)`` gives the unit hashes of a batch and where each
    document's end; ``piece_text(text, start, end)`` cuts a piece out.
    """
    total = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    parts = 1 + total // GROUP_BYTES
    frequent = frequent_anchors(docs, total, length, k, units)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hashes, pieces and windows take many times the memory of the texts.
        for batch in (part for whole in batches for part in portions(whole, 1, GROUP_BYTES)):
            hashes, ends, raw = units(batch.column(1))
            doc, first, windows, anchor = pieces_of(hashes, ends, length, k)
            size = raw.itemsize
            view, digest = memoryview(raw).cast("B"), xxhash.xxh64_intdigest
            hashed = lambda low, high: np.array([digest(view[a * size : b * size]) for a, b in zip(low.tolist(), high.tolist())], np.uint64)
            begins, uids = np.concatenate([[0], ends]), batch.column(0).to_numpy()
            often = np.isin(anchor, frequent)
            single = np.repeat(first[often], windows[often]) + np.arange(windows[often].sum()) - np.repeat(np.cumsum(windows[often]) - windows[often], windows[often])
            of = np.repeat(doc[often], windows[often])
            doc, first, windows, anchor = (c[~often] for c in (doc, first, windows, anchor))
            pieces = (np.maximum(anchor, np.uint64(1)), hashed(first, first + windows + length - 1), uids[doc], first - begins[doc], windows)
            singles = one_by_one(uids[of], single - begins[of], np.maximum(hashed(single, single + length), np.uint64(1)))
            anchor, text, uid, start, windows = (np.concatenate(c) for c in zip(pieces, singles))
            # Known repeats, with anchor 0, can go to any group.
            part = np.where(anchor > 0, anchor % np.uint64(parts), (uid % parts).astype(np.uint64))
            yield by_group(part.astype(np.int64), {"anchor": anchor, "hash": text, "uid": uid, "start": start.astype(np.int32), "windows": windows.astype(np.uint16)})

    reported = docs.mapInArrow(report, "part int, anchor binary, hash binary, uid binary, start binary, windows binary")
    kept = reported.groupBy("part").applyInArrow(lambda group: repeated_pieces(group, parts), "_uid long, start int, windows int, shard int, known boolean, copy_uids binary, copy_starts binary")
    wanted = kept.groupBy("_uid").agg(F.collect_list(F.struct("start", "windows", "shard", "known", "copy_uids", "copy_starts")).alias("pieces"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uid, text, pieces in zip(*batch.columns):
                value, text, flat = uid.as_py(), text.as_py(), pieces.values
                start, windows = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
                known = flat.field("known").to_numpy(zero_copy_only=False)
                cut = piece_text(text, start, np.where(known, start, start + windows + length - 1))
                yield pa.RecordBatch.from_arrays([flat.field("shard"), pa.array(np.full(len(start), value)), flat.field("start"), flat.field("windows"), flat.field("known"), pa.array(cut, pa.binary()), flat.field("copy_uids"), flat.field("copy_starts")], ["shard", "uid", "start", "windows", "known", "text", "copy_uids", "copy_starts"])

    fetched = docs.join(wanted, "_uid").select("_uid", "data", "pieces").mapInArrow(fetch, "shard int, uid long, start int, windows int, known boolean, text binary, copy_uids binary, copy_starts binary")

    def searched(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        uid, start, windows = (group.column(c).to_numpy() for c in ("uid", "start", "windows"))
        earlier = search(group.column("text").to_pylist(), uid, start, windows)
        base = np.cumsum(windows) - windows
        # One window of room between pieces keeps their spans apart.
        shifted = np.zeros(len(earlier) + (length + 1) * len(base), bool)
        shifted[np.arange(len(earlier)) + np.repeat(np.arange(len(base)) * (length + 1), windows)] = earlier
        low, high = spans(shifted, length)
        origin = base + np.arange(len(base)) * (length + 1)
        piece = np.searchsorted(origin, low, side="right") - 1
        return uid[piece], start[piece] + low - origin[piece], start[piece] + high - origin[piece]

    def look(group: pa.Table) -> pa.Table:
        pieces = group.filter(pc.invert(group.column("known"))).combine_chunks()
        found = [searched(pieces)] if len(pieces) else []
        # A copy comes after the piece it is listed with, so each of its windows starts earlier.
        for uids, starts, n in zip(group.column("copy_uids"), group.column("copy_starts"), group.column("windows").to_numpy()):
            if uids.is_valid:
                begin = np.frombuffer(starts.as_py(), np.int32).astype(np.int64)
                found.append((np.frombuffer(uids.as_py(), np.int64), begin, begin + n + length - 1))
        uid, low, high = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((low, uid))
        uid, low, high = uid[order], low[order], high[order]
        new = np.ones(len(uid), bool)
        new[1:] = uid[1:] != uid[:-1]
        first = np.flatnonzero(new)
        offsets = pa.array(np.append(first, len(uid)).astype(np.int32))
        pairs = [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int64))) for c in (low, high)]
        return pa.table([pa.array(uid[first]), *pairs], names=["_uid", "starts", "ends"])

    found = fetched.groupBy("shard").applyInArrow(look, "_uid long, starts array<long>, ends array<long>")
    return found.groupBy("_uid").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping and touching spans made one, in order."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist()))


def cut_documents(docs: DataFrame, found: DataFrame, cut: Callable, schema: str) -> DataFrame:
    """Apply ``cut(text, spans)`` to every document; its results follow the document's id in ``schema``."""
    names = [c.split()[0] for c in schema.split(",")]
    found = written(found, "repeated-spans", free_shuffle=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*batch.columns[1:]):
                pairs = merged(starts.values.to_numpy(), ends.values.to_numpy()) if starts.is_valid else []
                rows.append(cut(text.as_py(), pairs))
            columns = zip(*rows) if rows else [()] * (len(names) - 1)
            types = [pa.binary() if "binary" in c else pa.string() if "string" in c else pa.int64() for c in schema.split(",")[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    return docs.join(found, "_uid", "left").select("id", "data", "starts", "ends").mapInArrow(run, schema)


def rows_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_uid``, ``id`` and ``data`` of numbered documents; null texts are empty."""
    return docs.select("_uid", F.col(id_col).alias("id"), utf8(text_col).alias("data"))
