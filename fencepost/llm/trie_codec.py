"""Byte-pair encoding and decoding of whole texts, by a walk over a trie of their words.

The encoding of a word's prefix ends in some last token, and what stands before
that token is the encoding of a shorter prefix.  So one last token for every
node of a trie holds the encodings of all its words, and words with a common
beginning share the work on it.

Which token comes last at a node follows from its ancestors: it is the one that
ends there and stays whole right after the last token of the node where it
begins.  The distinct words of a portion of texts are visited in alphabetical
order, which is the depth-first order of their trie.  The nodes on the path to
the current word are all that has to be kept.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from fencepost.llm.texts import portions, tokenizer_file
from fencepost.sources.tables import table

#: Words whose ids a worker remembers, and pairs of tokens it knows to stay apart or not.
REMEMBERED = 300_000


class WordTrie:
    """The vocabulary and merges of a tokenizer, and the path of the depth-first walk."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], end: str):
        self.vocab, self.end = vocab, end
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.number = {token: array("i", [k]).tobytes() for token, k in vocab.items()}
        self.longest = max(map(len, vocab))
        self.whole: dict[tuple[str | None, str], bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge the adjacent pair of lowest rank until none is left."""
        worst = len(self.rank)
        while len(symbols) > 1:
            rank, k = min((self.rank.get(pair, worst), k) for k, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == worst:
                break
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
        return symbols

    def stays_whole(self, before: str | None, token: str, ended: bool) -> bool:
        """Whether ``token`` is a token of its own right after ``before``, or at the start of a word."""
        key = (before, token)
        found = self.whole.get(key)
        if found is None:
            letters = list(before or "") + list(token[: -len(self.end)] if ended else token)
            if ended:
                letters[-1] += self.end
            found = self.merged(letters) == ([token] if before is None else [before, token])
            if len(self.whole) >= 10 * REMEMBERED:
                self.whole.clear()
            self.whole[key] = found
        return found

    def last_token(self, path: list[str | None], word: str, depth: int, ended: bool) -> str:
        """The last token of the first ``depth`` letters of ``word``; ``path`` has those of all shorter prefixes."""
        first = max(0, depth - self.longest)
        letters = word[first:depth] + self.end if ended else word[first:depth]
        vocab, whole = self.vocab, self.whole
        for start in range(first, depth):
            token = letters[start - first :]
            if token in vocab:
                stays = whole.get((path[start], token))
                if stays or stays is None and self.stays_whole(path[start], token, ended):
                    return token
        raise ValueError(f"the vocabulary has no token for {word[depth - 1]!r}")

    def encoded(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Every distinct word with its ids as 32-bit numbers, in the depth-first order of their trie."""
        path: list[str | None] = [None]
        walked, end, last_token, number = "", len(self.end), self.last_token, self.number
        for word in sorted(set(words)):
            size = len(word)
            shared = 0
            for a, b in zip(walked, word):
                if a != b:
                    break
                shared += 1
            shared = min(shared, size - 1)
            del path[shared + 1 :]
            for depth in range(shared + 1, size):
                path.append(last_token(path, word, depth, False))
            walked = word[:-1]
            token = last_token(path, word, size, True)
            ids, depth = [number[token]], size - len(token) + end
            while depth:
                token = path[depth]
                ids.append(number[token])
                depth -= len(token)
            yield word, b"".join(ids[::-1])


class Codec:
    """Encodes and decodes texts as the tokenizer file says; one for each worker."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        if tokenizer["decoder"] or tokenizer["post_processor"] or not model["end_of_word_suffix"]:
            raise ValueError("made for tokenizers that mark the ends of words and have no decoder of their own")
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.trie = WordTrie({t: k for t, k in model["vocab"].items() if t not in special}, merges, model["end_of_word_suffix"])
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")" if special else "(?!)")
        library = Tokenizer.from_str(definition)
        self.normalized, self.pieces = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        split = next(p for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.ascii_pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.token = np.array([t for _, t in sorted((k, t) for t, k in (model["vocab"] | special).items())], object)
        self.known: dict[bytes, bytes] = {}

    def split(self, word: bytes) -> list[str]:
        """What the tokenizer encodes separately within a word, in byte letters; special tokens stay as they are."""
        text = word.decode("utf-8", "replace")
        if text.isascii() and text.isprintable() and "<" not in text:
            return self.ascii_pieces(text.lower())
        parts: list[str] = []
        for text in self.split_special.split(text):
            if text in self.special:
                parts.append(text)
            elif text:
                parts += [piece for piece, _ in self.pieces(self.normalized(text))]
        return parts

    def learn(self, words: set[bytes]) -> None:
        """Encode words not met before, all in one walk."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        letters = {word: word.decode().lower() for word in new if word.isalpha()}  # ASCII letters are one piece
        others = {word: self.split(word) for word in new if word not in letters}
        pieces = {*letters.values(), *(piece for split in others.values() for piece in split)} - self.special.keys()
        ids = dict(self.trie.encoded(pieces)) | {token: array("i", [k]).tobytes() for token, k in self.special.items()}
        self.known.update((word, ids[piece]) for word, piece in letters.items())
        self.known.update((word, b"".join(map(ids.__getitem__, split))) for word, split in others.items())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of every text, as 32-bit numbers.

        White space always ends a word, so a text's ids are those of its words in turn.
        """
        words = [text.split() for text in texts]
        self.learn({word for text in words for word in text})
        return [b"".join(map(self.known.__getitem__, text)) for text in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokenizer makes of ids: its tokens, special ones included, with a space between them."""
        return " ".join(self.token[ids].tolist())


_codecs: dict[int, Codec] = {}


def codec(definition: str) -> Codec:
    """The codec of a tokenizer file's content, kept by the worker."""
    key = hash(definition)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(definition)
    return _codecs[key]


def _definition(spark: SparkSession, tokenizer: str):
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text: ``id_col`` and ``ids``.

    ``tokenizer`` is the path of a tokenizer file on the machine that starts
    the job.  Each input row gives one row, repeated rows and null ids
    included.  A null text, like an empty one, has no ids.  Other columns are
    left out, whatever their names, and an empty table gives no rows.
    """
    definition = _definition(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = codec(definition.value)
        for batch in batches:
            for part in portions(batch, 1):
                ids = texts.encode([value or b"" for value in part.column(1).cast(pa.binary()).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decoded(rows: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of their token ids in a new column ``text_col``; no ids, or null, give an empty text.

    A column that already has the name ``text_col`` is refused.
    """
    if text_col in rows.columns:
        raise ValueError(f"there is already a column {text_col!r}")
    definition = _definition(rows.sparkSession, tokenizer)
    at = rows.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = codec(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                made = [texts.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, pa.string())], [*part.schema.names, text_col])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField(text_col, StringType())]))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    rows = decoded(encoded(table(spark, folder, "documents"), tokenizer), tokenizer)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
