"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut a text's bytes into tokens.  Wherever a token of each ends
at the same byte, the two are linked, and these places cut the text into groups
of tokens that cover the same bytes.

Most groups hold one token of each side, with equal bytes.  Which token of the
second tokenizer has the bytes of one of the first is known in advance, so such
groups are counted in vectors as long as the first vocabulary.  Only links of
the other, irregular groups are shuffled as pairs, after each document's have
been added up.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.packing import PATTERN
from fencepost.llm.texts import portions, tokenizer_file, written
from fencepost.llm.token_counts import byte_letters
from fencepost.sources.tables import table

#: Bytes of text aligned at once; their tokens take about fifty times as much memory.
ALIGNED_BYTES = 1_000_000
#: An id of the second vocabulary takes so many bits of a pair's number.
B_BITS = 24


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the map between tokens of equal bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        tokenizer = json.loads(byte_level)
        byte = {letter: b for b, letter in byte_letters().items()}
        special = {t["content"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(byte[c] for c in t): k for t, k in tokenizer["model"]["vocab"].items() if t not in special}
        merges = tokenizer["model"]["merges"]
        order = [ranks[bytes(byte[c] for c in "".join(m.split(" ") if isinstance(m, str) else m))] for m in merges]
        if order != sorted(order):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        self.a = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        ids = range(self.b.get_piece_size())
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(k)[3:-1], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
            for k in ids
        ]
        self.a_length, self.b_length = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        # Byte pieces come before the pieces of letters, which replace them here as they do in texts.
        of_bytes = {self.b_bytes[k]: k for k in ids if not (self.b.is_control(k) or self.b.is_unknown(k))}
        self.same = np.array([of_bytes.get(t, -1) for t in self.a_bytes], np.int64)
        self.a_text, self.b_text = list(map(str, range(len(self.a_bytes)))), list(map(str, ids))
        self.same_text = [f"{a}|{b}" for a, b in enumerate(self.same.tolist())]

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of every text; none where either changes the text's bytes."""
        all_a, all_b = [], self.b.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            whole = " " + text
            a = self.a.encode_ordinary(whole) if text else []
            data = whole.encode()
            if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, all_b[k])) != data:
                a, all_b[k] = [], []
            all_a.append(a)
        return all_a, all_b

    def aligned(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``COLUMNS`` for texts, all worked out at once."""
        list_a, list_b = self.tokens(texts)
        n_a, n_b = (np.array(list(map(len, t)), np.int64) for t in (list_a, list_b))
        a, b = (np.fromiter((k for text in t for k in text), np.int64, n.sum()) for t, n in ((list_a, n_a), (list_b, n_b)))
        # The texts' bytes lie end to end, alike on both sides, so a shared end of one text never meets another text.
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        _, last_a, last_b = np.intersect1d(a_end, b_end, assume_unique=True, return_indices=True)
        a_in, b_in = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        end_a, end_b = a[last_a], b[last_b]
        regular = (a_in == 1) & (b_in == 1) & (self.same[end_a] == end_b)
        text_of = np.searchsorted(np.cumsum(n_a), last_a, "right")
        n_groups = np.bincount(text_of, minlength=len(texts))
        groups = list(map(self.same_text.__getitem__, end_a.tolist()))
        for k in np.flatnonzero(~regular).tolist():
            i, j = last_a[k] + 1, last_b[k] + 1
            of_a, of_b = a[i - a_in[k] : i].tolist(), b[j - b_in[k] : j].tolist()
            groups[k] = ",".join(map(self.a_text.__getitem__, of_a)) + "|" + ",".join(map(self.b_text.__getitem__, of_b))
        ends = np.cumsum(n_groups)
        shown = [";".join(groups[i:j]) for i, j in zip((ends - n_groups).tolist(), ends.tolist())]
        ones = np.bincount(text_of[regular], minlength=len(texts))
        pair = np.stack([text_of[~regular], end_a[~regular] << B_BITS | end_b[~regular]])
        (pair_text, pair), times = np.unique(pair, axis=1, return_counts=True) if pair.size else (pair, np.zeros(0, np.int64))
        pairs = pa.array(np.cumsum(np.append(0, np.bincount(pair_text, minlength=len(texts)))), pa.int32())
        return [
            pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(shown),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(ones)), pa.int32()), pa.array(end_a[regular], pa.int32())),
            pa.ListArray.from_arrays(pairs, pa.array(pair, pa.int64())), pa.ListArray.from_arrays(pairs, pa.array(times, pa.int64())),
        ]


COLUMNS = "n_a long, n_b long, n_groups long, groups string, ones array<int>, pairs array<long>, times array<long>"
_aligners: dict[int, Aligner] = {}


def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of two tokenizer files' contents, kept by the worker."""
    key = hash((byte_level, pieces))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_level, pieces)
    return _aligners[key]


def token_groups(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of tokens that cover the same bytes, for every whole text.

    ``byte_level`` is the path of a byte-level tokenizer's file and ``pieces``
    that of a piece model, which puts a space before a text; the first gets the
    same space.  One row for each input row: ``id``, tokens of either side,
    groups, the groups as text (``a1,a2|b1;a3|b2``), the first side's token of
    every one-to-one group (``ones``), and the links of the other groups as
    numbered pairs with their times.  Null and empty texts, and texts that a
    tokenizer changes, have no tokens.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        files = context.broadcast((first.read(), second.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(*files.value)
        for batch in batches:
            for part in portions(batch, 1, ALIGNED_BYTES):
                columns = both.aligned([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *(c.split()[0] for c in COLUMNS.split(", "))])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, f"id {docs.schema[id_col].dataType.simpleString()}, {COLUMNS}")


def pair_counts(groups: DataFrame, a_tokens: int, same: np.ndarray) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``a``, ``b``, ``pair``, ``count``, and ``best`` for b's most frequent.

    ``same`` names the token of the second side with the bytes of each of the
    first.  Every task adds up its one-to-one groups in one vector of
    ``a_tokens`` numbers.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(a_tokens, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=a_tokens)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen << B_BITS | same[seen]), pa.array(total[seen])], ["pair", "count"])

    one_to_one = groups.select("ones").mapInArrow(add_up, "pair long, count long")
    others = groups.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("link.pairs", "link.times")
    counts = one_to_one.unionByName(others.toDF("pair", "count")).groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.select(F.shiftright("pair", B_BITS).cast("int").alias("a"), (F.col("pair") % (1 << B_BITS)).cast("int").alias("b"), "pair", "count")
    counts = written(counts, "pair-counts")
    # One row for each id of the second vocabulary.
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(F.broadcast(highest), "b").select("a", "b", "pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def with_link_counts(groups: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How usual the links of every text are among those of all texts.

    ``groups`` comes from ``token_groups``, which the same files made; its
    columns and any others are kept.  Adds the number of links (``n_links``),
    of those that are their second token's most frequent, ties included
    (``n_best``), and the sum of their counts (``count_sum``).
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        same = aligner(first.read(), second.read()).same
    groups = written(groups.withColumn("row", F.monotonically_increasing_id()), "token-groups")
    counts = written(pair_counts(groups, len(same), same), "pair-counts-best")

    # At most one row for each token of the first vocabulary comes to the driver and goes to the tasks.
    equal = F.broadcast(counts.sparkSession.createDataFrame([(a, a << B_BITS | b) for a, b in enumerate(same.tolist()) if b >= 0], "a int, pair long"))
    usual = np.zeros((2, len(same)), np.int64)
    for row in counts.join(equal, ["a", "pair"]).select("a", "count", "best").collect():
        usual[:, row["a"]] = row["count"], row["best"]
    vectors = groups.sparkSession.sparkContext.broadcast(usual)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones = batch.column(1)
            sums = np.append(np.zeros((2, 1), np.int64), np.cumsum(vectors.value[:, ones.flatten().to_numpy()], axis=1), axis=1)
            ends = np.append(0, np.cumsum(ones.value_lengths().to_numpy()))
            count, best = np.diff(sums[:, ends], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), pa.array(best)], ["row", "count_sum", "n_best"])

    regular = groups.select("row", "ones").mapInArrow(look_up, "row long, count_sum long, n_best long")
    link = groups.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    irregular = link.join(counts.select("pair", "count", "best"), "pair").select(
        "row", (F.col("times") * F.col("count")).alias("count_sum"), (F.col("times") * F.col("best").cast("long")).alias("n_best")
    )
    sums = regular.unionByName(irregular).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    # Tokens that end at one byte are the last of a group, so a group has one link.
    return groups.join(sums, "row").withColumn("n_links", F.col("n_groups")).drop("row", "ones", "pairs", "times")


def document_alignment(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Every document's aligned tokens in numbers, with a digest of its groups."""
    byte_level, pieces = byte_level or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model")
    groups = token_groups(table(spark, folder, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    links = with_link_counts(groups.withColumn("groups_sha256", digest).drop("groups"), byte_level, pieces)
    return links.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
