"""Near duplicates by SimHash, with links found by meet-in-the-middle ball hashing.

A document's fingerprint is the bitwise majority of its shingles' hashes.  Two
fingerprints link at three or fewer differing bits.  To find the links without
comparing all pairs, the 64 bits are cut into three blocks.  For each block
left out in turn, a fingerprint emits the rest of its bits and every variant of
them with one bit flipped: all variants within half the radius.  Two linked
fingerprints meet in at least one variant:

* with the block that holds most of the differing bits kept in, and another
  left out, at most two of the remaining bits differ, and each side reaches the
  middle by one flip;
* where all three differing bits lie in one block, the rest is equal once that
  block is left out.

Variants are shuffled, those that collide are compared bit by bit, and each
task reports its links as stars, one row for each fingerprint it could link.
Copies share a fingerprint and are collapsed before anything is emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import numbered, utf8, written
from fencepost.operators.components import connected_components
from fencepost.sources.tables import table

SEED = 42
#: First bit and width of the three blocks.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Variants handled by one task of the comparison, on average.
VARIANTS_PER_TASK = 1_500_000
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Bitwise majority over the XXH64 hashes of all word shingles; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in zip(*(words[k:] for k in range(shingle)))], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[k : k + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Replace the last column of ``docs``, the text as bytes, by ``fp``: the fingerprint's 64 bits as a signed long."""
    kept = docs.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(v.as_py(), shingle) for v in batch.columns[-1]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], [*kept, "fp"])

    return docs.mapInArrow(run, docs.select(*kept, F.lit(0).cast("long").alias("fp")).schema)


def variants(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every variant of every fingerprint, and the fingerprint it comes from.

    The block left out is cleared except for its lowest two bits, which tell the blocks apart.
    """
    out = []
    for k, (first, width) in enumerate(BLOCKS):
        left_out = ((1 << width) - 1) << first
        rest = (fps & np.uint64(~left_out & (2**64 - 1))) | np.uint64(k << first)
        flips = [0] + [1 << b for b in range(64) if not left_out >> b & 1]
        out.append(rest[:, None] ^ np.array(flips, dtype=np.uint64)[None, :])
    keys = np.concatenate(out, axis=1)
    return keys.ravel(), np.repeat(fps, keys.shape[1])


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as the links ``left``-``right``, as (fingerprint, smallest one of its group)."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = label != np.arange(len(nodes))
    return nodes[linked], nodes[label[linked]]


def colliding(keys: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``radius`` bits among fingerprints that share a variant, as stars."""
    order = np.argsort(keys)
    keys, fps = keys[order], fps[order]
    shared = np.zeros(len(keys) + 1, bool)
    shared[1:-1] = keys[1:] == keys[:-1]
    several = shared[1:] | shared[:-1]
    keys, fps = keys[several], fps[several]
    left, right = [fps[:0]], [fps[:0]]
    at, apart = np.arange(len(keys)), 1
    while True:
        at = at[at + apart < len(keys)]
        at = at[keys[at] == keys[at + apart]]
        if not len(at):
            break
        near = at[np.bitwise_count(fps[at] ^ fps[at + apart]) <= radius]
        left.append(fps[near])
        right.append(fps[near + apart])
        if sum(map(len, left)) > 4_000_000:
            a, b = stars(np.concatenate(left), np.concatenate(right))
            left, right = [a], [b]
        apart += 1
    return stars(np.concatenate(left), np.concatenate(right))


def linked_fingerprints(fps: DataFrame, radius: int = 3) -> DataFrame:
    """Distinct fingerprints ``fp`` with the ``label`` they share with all they can reach; lone ones are left out."""
    if radius > 3:
        raise ValueError("three blocks and one flip find links of at most three bits")
    spark = fps.sparkSession
    per_fp = len(variants(np.zeros(1, np.uint64))[0])
    tasks = 1 + fps.count() * per_fp // VARIANTS_PER_TASK

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, of = variants(batch.column(0).to_numpy().view(np.uint64))
            task = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(tasks)
            order = np.argsort(task, kind="stable")
            keys, of, task = keys[order], of[order], task[order]
            cuts = np.flatnonzero(np.diff(task)) + 1
            first = np.concatenate([[0], cuts]) if len(task) else cuts
            pack = lambda a: pa.array([x.tobytes() for x in np.split(a, cuts)] if len(a) else [], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(task[first].astype(np.int32)), pack(keys), pack(of)], ["task", "keys", "fps"])

    def compare(group: pa.Table) -> pa.Table:
        joined = lambda c: np.concatenate([np.frombuffer(v.as_py(), np.uint64) for v in group.column(c)])
        a, b = colliding(joined("keys"), joined("fps"), radius)
        return pa.table({"src": a.view(np.int64), "dst": b.view(np.int64)})

    links = fps.select("fp").mapInArrow(emit, "task int, keys binary, fps binary").groupBy("task").applyInArrow(compare, "src long, dst long")
    links = written(links.distinct(), "fingerprint-links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    if links.isEmpty():
        return spark.createDataFrame([], "fp long, label long")
    return connected_components(ends, links).select(F.col("id").alias("fp"), "label")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Each row's ``_uid``, ``id``, ``fp`` and ``component_id``, the smallest id reachable over links.

    ``docs`` has a unique ``_uid`` (see ``texts.numbered``).  Null and empty
    texts have fingerprint zero and are linked like any other.  Null ids never
    name a group unless it has no other.
    """
    rows = docs.select("_uid", F.col(id_col).alias("id"), utf8(text_col).alias("data"))
    found = written(fingerprints(rows, shingle), "fingerprints")
    each = written(found.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints-distinct")
    reached = each.join(linked_fingerprints(each, radius), "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    firsts = reached.groupBy("label").agg(F.min("first").alias("component_id"))
    return found.join(reached.join(firsts, "label").select("fp", "component_id"), "fp").select("_uid", "id", "fp", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, the first in the order of ids."""
    # As one struct, the columns of ``docs`` can't clash with those used here.
    rows = numbered(docs.select(F.struct("*").alias("row")), f"row.{id_col}", f"row.{text_col}")
    copies = near_duplicates(rows, "_uid", f"row.{text_col}", shingle, radius).where("component_id != _uid").select("_uid")
    return rows.join(written(copies, "near-copies"), "_uid", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    docs = numbered(table(spark, folder, "documents").select("doc_id", "text"))
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
