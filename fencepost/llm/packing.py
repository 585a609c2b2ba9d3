"""Documents packed into training sequences by bin completion.

Texts are encoded, and texts longer than a sequence are cut into full pieces
and a remainder.  What is left to decide is which pieces share a sequence.

Pieces of one length are interchangeable, so the search works on the number of
pieces of each length: at most one number per length, however large the corpus.
It completes one sequence at a time.  The longest piece left opens it, and a
branch and bound over the fillings of the rest keeps the best one found,
starting from best fit.  Longer pieces are tried first, which skips fillings
that others dominate; a branch ends when its waste cannot fall below the best.
A completed sequence is used as often as its pieces last.

The plan is then applied in parallel: a piece's rank among those of its length
says which sequence and offset it gets.
"""

from __future__ import annotations

import json
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.llm.texts import numbered, tokenizer_file, utf8, written
from fencepost.llm.token_counts import byte_letters
from fencepost.sources.tables import table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts into which the pieces of one length are dealt to be ranked.
RANK_PARTS = 64
#: Fillings looked at for one sequence before the best one found is taken.
NODES = 3000


class TextIds:
    """Ids of texts under a byte-level tokenizer, as little-endian 32-bit numbers."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        byte = {letter: b for b, letter in byte_letters().items()}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        vocab = {t: k for t, k in tokenizer["model"]["vocab"].items() if t not in special}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in tokenizer["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        ranks = {bytes(byte[c] for c in t): k for t, k in vocab.items()}
        self.encoding = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: bytes) -> bytes:
        # Whole texts: word by word, most of the time would go into the calls.
        return self.encoding.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all").astype("<u4").tobytes()


_compiled: dict[int, TextIds] = {}


def compiled(definition: str) -> TextIds:
    key = hash(definition)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TextIds(definition)
    return _compiled[key]


def cut(total: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones after a first one that may be shorter."""
    first = total % size or size
    return [(0, first), *((start, size) for start in range(first, total, size))]


def completion(rest: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """The lengths that best fill ``rest``, by branch and bound over the lengths that are left (ascending)."""
    best, waste, nodes = [], rest, 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(rest, len(lengths), ())]
    while stack and waste and nodes < NODES:
        room, top, taken = stack.pop()
        nodes += 1
        if room < waste:
            best, waste = list(taken), room
        k = bisect_right(lengths, room, 0, top) - 1
        while k >= 0 and taken.count(lengths[k]) >= left[lengths[k]]:
            k -= 1
        if k < 0:
            continue
        # Without lengths[k]: the next shorter ones.  A single shorter piece that leaves more room than the
        # best waste must be followed by others, so the branch stays open only while there are any.
        if k > 0:
            stack.append((room, k, taken))
        stack.append((room - lengths[k], k + 1, (*taken, lengths[k])))
    return best


def plan(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Sequences as (lengths, how often), for ``counts`` pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    sequences = []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        chosen = [longest, *completion(size - longest, lengths, left)]
        left[longest] += 1
        times = min(left[x] // chosen.count(x) for x in set(chosen))
        for x in chosen:
            left[x] -= times
        lengths = [x for x in lengths if left[x]]
        sequences.append((chosen, times))
    return sequences


def places(sequences: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For ranges of ranks, sorted by (length, first rank): that key, the first sequence, and the offset."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in sequences:
        offset = 0
        for length in lengths:
            rows.append((length << 44 | used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    keys, first, offsets = (np.array(c, np.int64) for c in (zip(*sorted(rows)) if rows else ((), (), ())))
    return keys, first, offsets


def pieces(docs: DataFrame, tokenizer: str, size: int, end: int, with_ids: bool) -> DataFrame:
    """``docs`` (``_uid``, ``id``, ``data``) encoded and cut; see ``packed`` for the columns."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    closing = array("I", [end]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = compiled(definition.value)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column(2)):
                ids = encoder.ids(text.as_py()) + closing
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((k, piece, start, length, zlib.crc32(part), part if with_ids else None))
            at, piece, start, length, crc, part = zip(*rows) if rows else ((),) * 6
            at = pa.array(at, pa.int32())
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc)), pa.array(part, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_uid", "id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"_uid long, id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def packed(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's pieces with the sequence and offset they go to.

    Columns: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``, and ``ids`` (little-endian 32-bit) with
    ``with_ids``.  A document's ids are followed by ``end``; a null or empty
    text is that id alone.  Repeated rows are packed each.  ``tokenizer`` is the
    path of a byte-level tokenizer file on the machine that starts the job.
    """
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id").select("_uid", "id", utf8("text").alias("data"))
    cut_up = written(pieces(rows, tokenizer, size, end, with_ids), "pieces").withColumn("part", F.pmod(F.xxhash64("_uid", "piece"), F.lit(RANK_PARTS)).cast("int"))
    parts = cut_up.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = written(parts.withColumn("before", F.coalesce(before, F.lit(0))), "piece-ranks")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(places(plan(counts, size)))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("_uid", "piece")) - 1
    ranked = cut_up.withColumn("within", within).join(parts.drop("count"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("within"))
    columns = ["id", "piece", "start", "length", "ids_crc32", "ids", "rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, first, offsets = shared.value
        for batch in batches:
            at = batch.column(3).to_numpy() << 44 | batch.column(6).to_numpy()
            k = np.searchsorted(keys, at, side="right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(first[k] + at - keys[k]), pa.array(offsets[k])], [*columns[:6], "sequence_id", "offset"])

    kind = cut_up.schema["id"].dataType.simpleString()
    done = ranked.select(*columns).mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long")
    return (done if with_ids else done.drop("ids")).withColumnRenamed("id", id_col)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves, from ``packed(..., with_ids=True)``: ``sequence_id`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return packed(table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
