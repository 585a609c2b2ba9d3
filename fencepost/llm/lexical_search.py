"""Ranked search for texts by their words, with bit-sliced Bloom signatures.

Every document gets a Bloom filter of its terms.  A term that occurs often is
entered again for 2, 4, 8 and more occurrences, so the filter also bounds how
often.  The filters of a block of similar documents are stored the other way
round: one bitmap over the documents for each position in the filter.  Joining
a term's few bitmaps shows all documents of the block that may hold it, and
never misses one.

Summing the terms' weights over these bitmaps gives each document a score that
it cannot exceed.  The texts with the highest bounds are scored first.  Their
exact scores exclude nearly all other documents, and whatever is not provably
excluded is scored exactly too.  So the ranking is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.llm.texts import numbered, portions, utf8, written
from fencepost.sources.tables import table

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Positions in a filter for each entry of the largest document, and positions set for an entry.
BITS, HASHES = 16, 5
#: Documents in a block.
BLOCK = 512
#: Characters of the queries that are searched for at once.
QUERY_CHARACTERS = 400_000


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def term_hash(term: bytes) -> int:
    return xxhash.xxh3_64_intdigest(term)


def positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where terms of these hashes stand in a filter of ``size`` positions, for at least 2**level occurrences."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    first, step = mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(size)


def blocks_of(uids: list[int], texts: list[bytes]) -> Iterator[tuple[list[int], list[int], int, bytes]]:
    """Documents in blocks of similar size: their ids, numbers of terms, filter size and bitmaps."""
    hashes: dict[bytes, int] = {}
    documents = []
    for uid, text in zip(uids, texts):
        count = Counter(terms(text))
        for term in count:
            if term not in hashes:
                hashes[term] = term_hash(term)
        of = np.fromiter(map(hashes.__getitem__, count), np.uint64, len(count))
        times = np.fromiter(count.values(), np.int64, len(count))
        if len(count):
            documents.append((int(np.frexp(times)[1].sum()), uid, int(times.sum()), of, times))
    documents.sort(key=lambda d: d[:2])
    start = 0
    while start < len(documents):
        stop = start + 1
        while stop < min(len(documents), start + BLOCK) and documents[stop][0] <= 2 * documents[start][0]:
            stop += 1
        block, size = documents[start:stop], BITS * documents[stop - 1][0]
        bits = np.zeros((size, stop - start), bool)
        for column, (_, _, _, of, times) in enumerate(block):
            level = 0
            while len(of):
                bits[positions(of, level, size).ravel(), column] = True
                level += 1
                of, times = of[times >= 2**level], times[times >= 2**level]
        yield [d[1] for d in block], [d[2] for d in block], size, np.packbits(bits, axis=1).tobytes()
        start = stop


def signatures(rows: DataFrame) -> DataFrame:
    """The index of ``rows`` (``_uid``, ``data``): ``uids``, ``sizes`` in terms, filter ``size`` and ``bitmaps`` of every block.

    Documents without a term have no place in it.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                for uids, sizes, size, bitmaps in blocks_of(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    values = [pa.array([uids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([size]), pa.array([bitmaps], pa.binary())]
                    yield pa.RecordBatch.from_arrays(values, ["uids", "sizes", "size", "bitmaps"])

    return written(rows.select("_uid", "data").mapInArrow(build, "uids array<long>, sizes array<long>, size long, bitmaps binary"), "signatures")


@dataclass
class Queries:
    """Queries with the weights of their terms in a corpus of ``documents`` texts that hold ``all_terms`` terms."""

    items: list[Counter]
    documents: int
    all_terms: int
    weight: dict[bytes, int]

    def __post_init__(self):
        self.order = {term: k for k, term in enumerate(self.weight)}
        self.hashes = np.array(list(map(term_hash, self.weight)), np.uint64)
        self.rows = [np.array([self.order[t] for t in item if t in self.weight], np.int64) for item in self.items]
        self.factors = [np.array([n * self.weight[t] for t, n in item.items() if t in self.weight], float) for item in self.items]

    def length_part(self, size):
        return 25 + 75 * size * self.documents // self.all_terms

    def score(self, item: int, count: Counter, size: int) -> int:
        m = self.length_part(size)
        found = ((n * self.weight[t], count[t]) for t, n in self.items[item].items() if t in count)
        return sum(factor * (10**9 * times // (1000 * times + 8 * m)) for factor, times in found)

    def bounds(self, sizes: np.ndarray, size: int, bitmaps: bytes) -> np.ndarray:
        """For every query and document of a block, a score that the document cannot exceed.

        All numbers are whole and below 2**53, so that sums of doubles are exact.
        """
        slices = np.frombuffer(bitmaps, np.uint8).reshape(size, -1)
        some, most = np.arange(len(self.hashes)), None
        level = 0
        while len(some):
            may = np.bitwise_and.reduce(slices[positions(self.hashes[some], level, size)], axis=1)
            held = may.any(axis=1)
            some, may = some[held], np.unpackbits(may[held], axis=1, count=len(sizes)).astype(bool)
            if most is None:
                present, most = some, np.zeros((len(some), len(sizes)), np.int64)
            at = np.searchsorted(present, some)
            # A document that lacks a lower level cannot have this one.
            may &= most[at] == (2**level - 1)
            most[at] = np.where(may, 2 ** (level + 1) - 1, most[at])
            some = some[may.any(axis=1)]
            level += 1
        part = 10**9 * most // (1000 * most + 8 * self.length_part(sizes))
        part = np.vstack([part, np.zeros(len(sizes), np.int64)]).astype(float)
        place = np.full(len(self.hashes), len(present))
        place[present] = np.arange(len(present))
        return np.array([factor @ part[place[rows]] for rows, factor in zip(self.rows, self.factors)]).reshape(len(self.items), len(sizes))


def documents_holding(rows: DataFrame, wanted: set[bytes]) -> dict[bytes, int]:
    """In how many texts each wanted term occurs; one number for each term comes to the driver."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(shared.value.intersection(terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["term", "n"])

    counts = rows.select("data").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(row["term"]): row["n"] for row in counts.collect()}


def bounded(index: DataFrame, queries: Queries, top: int, worst: list[tuple[int, int]] | None = None) -> DataFrame:
    """Documents that may be among the ``top`` of a query: ``item``, ``_uid`` and ``bound``.

    Without ``worst``, each task gives its highest bounds only.  With it (the
    score and id of a document already found in last place, for each query),
    it gives every document that is not provably behind.
    """
    shared = index.sparkSession.sparkContext.broadcast((queries, worst))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, last = shared.value
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for uids, sizes, size, bitmaps in zip(*batch.columns):
                uids, sizes = uids.values.to_numpy(), sizes.values.to_numpy()
                for item, bound in enumerate(asked.bounds(sizes, size.as_py(), bitmaps.as_py())):
                    if last:
                        score, uid = last[item]
                        keep = (bound > score) | (bound == score) & (bound > 0) & (uids <= uid)
                        if keep.any():
                            yield found([item] * int(keep.sum()), uids[keep], bound[keep])
                        continue
                    old = best.get(item)
                    keep = bound > 0 if old is None or len(old[0]) < top else bound >= old[1][-1]
                    if keep.any():
                        u, b = (uids[keep], bound[keep]) if old is None else (np.append(old[0], uids[keep]), np.append(old[1], bound[keep]))
                        first = np.lexsort((u, -b))[:top]
                        best[item] = u[first], b[first]
        for item, (u, b) in best.items():
            yield found([item] * len(u), u, b)

    def found(items: list[int], uids: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(items, pa.int32()), pa.array(uids), pa.array(bound.astype(np.int64))], ["item", "_uid", "bound"])

    return index.mapInArrow(search, "item int, _uid long, bound long")


def exact_scores(rows: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """The exact score of every candidate (``item``, ``_uid``) from the document's whole text."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)
    # Written first, so that Spark knows its size and decides whether to broadcast it.
    wanted = written(candidates.groupBy("_uid").agg(F.collect_list("item").alias("items")), "candidates")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for uid, text, items in zip(*(batch.column(k) for k in range(3))):
                count = Counter(terms(text.as_py()))
                size = count.total()
                found += [(item, uid.as_py(), shared.value.score(item, count, size)) for item in items.as_py()]
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["item", "_uid", "score"])

    return rows.join(wanted, "_uid").select("_uid", "data", "items").mapInArrow(score, "item int, _uid long, score long")


def first_ranks(scores: DataFrame, by: str, top: int) -> DataFrame:
    """The ``top`` rows of every query, numbered from 1; among equal ones the lower id comes first."""
    order = Window.partitionBy("item").orderBy(F.desc(by), "_uid")
    return scores.where(F.col(by) > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def query_blocks(queries: DataFrame, characters: int) -> Iterator[list[tuple]]:
    """(id, text) of the distinct queries, in blocks of bounded size."""
    block, size = [], 0
    for row in queries.distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked(
    docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", query_characters: int = QUERY_CHARACTERS,
) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for every query: ``item_col``, ``rank``, ``id_col``, ``score``.

    Equal scores are ranked by ascending id.  Repeated rows of ``docs`` are
    documents of their own; of repeated rows of ``queries`` one is taken.  Null
    texts have no terms.  An empty table on either side gives no rows.  Other
    columns are left out, whatever their names.
    """
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text")
    rows = rows.select("_uid", "id", utf8("text").alias("data"))
    index = signatures(rows)
    sizes = index.select(F.explode("sizes").alias("n")).agg(F.count("n").alias("documents"), F.sum("n").alias("terms")).first()
    types = [queries.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()]
    schema = f"{item_col} {types[0]}, rank int, {id_col} {types[1]}, score long"
    result = docs.sparkSession.createDataFrame([], schema)
    if not sizes["documents"]:
        return result
    for block in query_blocks(queries.select(F.col(item_col), F.col(item_text_col)), query_characters):
        items = [Counter(terms((text or "").encode())) for _, text in block]
        held = documents_holding(rows, {term for item in items for term in item})
        weight = {t: math.floor(1000 * math.log((2 * sizes["documents"] + 2) / (2 * n + 1))) for t, n in held.items()}
        asked = Queries(items, sizes["documents"], sizes["terms"], weight)
        likely = first_ranks(bounded(index, asked, top), "bound", top)
        last = {r["item"]: (r["score"], r["_uid"]) for r in first_ranks(exact_scores(rows, likely, asked), "score", top).where(F.col("rank") == top).collect()}
        possible = bounded(index, asked, top, [last.get(k, (0, -1)) for k in range(len(block))])
        best = first_ranks(exact_scores(rows, possible, asked), "score", top)
        names = docs.sparkSession.createDataFrame([(k, name) for k, (name, _) in enumerate(block)], f"item int, name {types[0]}")
        found = best.join(names, "item").join(rows.select("_uid", "id"), "_uid")
        result = result.unionByName(found.select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the words they share."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
