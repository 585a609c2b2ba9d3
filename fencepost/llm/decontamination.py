"""Benchmark passages in documents, found by pigeonhole edit matching.

A benchmark item may appear in a document with a few edits.  Cut the item into
one piece more than the edits allowed: whatever the edits, one piece is left
whole.  An Aho-Corasick automaton finds all exact piece hits in one pass over a
document.  Myers' bit-parallel algorithm then computes the edit distance of the
whole item around each hit.

Case and the kind of white space do not count.  A passage consists of whole
words: the item "yes" is not in "yesterday".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import written
from fencepost.sources.tables import table

#: One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 20
#: Shorter items, such as "yes" or "42", occur in unrelated documents and tell nothing.
LEAST_CHARACTERS = 20
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARACTERS = 4_000_000
#: Letters and digits, without those of scripts that put no spaces between words (Thai to Burmese, Khmer, Chinese, Japanese).
LETTER = r"[^\W\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]"
INSIDE_WORD = re.compile(LETTER + LETTER)


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def distances(pattern: str, text: str, from_start: bool = False) -> list[int]:
    """The least edit distance of ``pattern`` to a passage that ends at each position of ``text``.

    Passages may begin anywhere, or with ``from_start`` only where the text does.
    """
    m = len(pattern)
    at: dict[str, int] = {}
    for k, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << k
    full, last, first = (1 << m) - 1, 1 << (m - 1), int(from_start)
    up, down, score = full, 0, m
    found = [m]
    for c in text:
        eq = at.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        more = down | ~(diagonal | up) & full
        less = up & diagonal
        if more & last:
            score += 1
        elif less & last:
            score -= 1
        found.append(score)
        more, less = (more << 1 | first) & full, less << 1 & full
        up = less | ~(diagonal | more) & full
        down = more & diagonal
    return found


def cuts_word(text: str, at: int) -> bool:
    """Whether position ``at`` lies inside a word; scripts without spaces may be cut anywhere."""
    return 0 < at < len(text) and INSIDE_WORD.match(text, at - 1) is not None


def closest_passage(pattern: str, text: str, low: int, high: int, edits: int) -> tuple[int, int] | None:
    """Distance and end of the passage of whole words in ``text[low:high]`` nearest to ``pattern``, if within ``edits``."""
    best = None
    for size, distance in enumerate(distances(pattern, text[low:high])):
        end = low + size
        if distance > edits or cuts_word(text, end):
            continue
        for back, exact in enumerate(distances(pattern[::-1], text[low:end][::-1], from_start=True)):
            if exact <= edits and not cuts_word(text, end - back) and (best is None or exact < best[0]):
                best = (exact, end)
    return best


class Items:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, items: Iterable[tuple[int, str]], characters_per_edit: int):
        self.items = [(number, text, len(text) // characters_per_edit) for number, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * j // (edits + 1) for j in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(text[a:b], []).append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, of in places.items():
            self.automaton.add_word(piece, (len(piece), of))
        self.automaton.make_automaton()

    def found_in(self, text: str) -> list[tuple[int, int, int]]:
        """(item, distance, end of the passage) for each item in ``text``, in normalised characters."""
        text = plain(text)
        tried: dict[int, int] = {}
        found: dict[int, tuple[int, int, int]] = {}
        for end, (size, of) in self.automaton.iter(text):
            for k, offset in of:
                if k in found:
                    continue
                number, item, edits = self.items[k]
                start = end + 1 - size - offset
                if tried.get(k) == start:
                    continue
                tried[k] = start
                low = max(0, start - edits)
                passage = closest_passage(item, text, low, start + len(item) + edits, edits)
                if passage:
                    found[k] = (number, *passage)
        return list(found.values())


def blocks(benchmark: DataFrame, id_col: str, text_col: str, characters: int, least: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's distinct items, with their ids as text, in blocks of bounded size; those under ``least`` characters are left out."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t")).where("t is not null").distinct()
    for row in rows.toLocalIterator():
        text = plain(row["t"])
        if len(text) >= max(least, 1):
            block.append((row["i"], text))
            size += len(text)
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searcher(spark: SparkSession, block: list[tuple[int, str]], characters_per_edit: int):
    shared = spark.sparkContext.broadcast(block)
    return lambda: Items(shared.value, characters_per_edit)


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    characters_per_edit: int = CHARACTERS_PER_EDIT,
    block_characters: int = BLOCK_CHARACTERS,
    least_characters: int = LEAST_CHARACTERS,
) -> DataFrame:
    """One row for each document and benchmark item in it: ids, edit distance, and where the passage ends.

    The benchmark is the query set: it is taken in blocks of bounded size, and
    each block is searched for in every whole document.  Null texts hold
    nothing.  Repeated rows of ``docs`` are searched each.  Items of fewer than
    ``least_characters`` characters are not looked for.
    """
    id_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = f"{id_col} {id_type.simpleString()}, {item_col} string, distance int, passage_end long"
    rows = docs.select(F.col(id_col), F.col(text_col)).where(F.col(text_col).isNotNull())
    result = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(benchmark, item_col, item_text_col, block_characters, least_characters):
        build = _searcher(docs.sparkSession, block, characters_per_edit)

        def search(batches: Iterator[pa.RecordBatch], build=build) -> Iterator[pa.RecordBatch]:
            items = build()
            for batch in batches:
                hits = [(k, *hit) for k, text in enumerate(batch.column(1)) for hit in items.found_in(text.as_py())]
                at, numbers, distances, ends = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int32())), pa.array(numbers, pa.string()), pa.array(distances, pa.int32()), pa.array(ends, pa.int64())], [id_col, item_col, "distance", "passage_end"])

        result = result.unionByName(rows.mapInArrow(search, schema))
    return result.withColumn(item_col, F.col(item_col).cast(item_type))


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    characters_per_edit: int = CHARACTERS_PER_EDIT,
    block_characters: int = BLOCK_CHARACTERS,
    least_characters: int = LEAST_CHARACTERS,
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; all other rows and columns stay as they are.

    Between the blocks of a large benchmark the rows left are written, so a
    task holds one block at a time.
    """
    for n, block in enumerate(blocks(benchmark, item_col, item_text_col, block_characters, least_characters)):
        docs = written(docs, "without-leaks") if n else docs
        build = _searcher(docs.sparkSession, block, characters_per_edit)

        def clean(batches: Iterator[pa.RecordBatch], build=build) -> Iterator[pa.RecordBatch]:
            items = build()
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col))
                yield batch.filter(pa.array([not items.found_in(t.as_py() or "") for t in texts], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage's item."""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
