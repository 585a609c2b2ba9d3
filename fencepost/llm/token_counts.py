"""Token counts by a transducer compiled from a byte-pair tokenizer.

Byte-pair encoding is finite-state on a word: after any prefix, the rest of the
encoding depends only on the longest suffix that can still grow into a token,
and on the last token before each place where such a token could begin.  Those
facts are the states of a deterministic transducer.  Its transitions carry the
change in the number of tokens.  States are built when a text first reaches
them and are kept for the life of the worker.

White space resets the transducer, so the state map of a chunk of text is
short: what precedes the first white space still depends on the state before,
the middle is a number, and what follows the last white space decides the state
after.  Two neighbouring maps compose into one.  Long texts are cut into chunks
that run in different tasks, and a prefix scan over their maps gives the total.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import numbered, tokenizer_file, utf8
from fencepost.sources.tables import table

SPACE = b" \t\n\r\x0b\x0c"
#: White space of the tokenizer's normalizer, as Unicode defines it.
UNICODE_SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK_BYTES = 1 << 20
#: Distinct words remembered by a worker.
REMEMBERED = 300_000


def byte_letters() -> dict[int, str]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Transducer:
    """Counts the tokens of one word; see the module's description of its states."""

    def __init__(self, tokens: set[str], merges: list[tuple[str, str]], end: str):
        self.tokens, self.end = tokens, end
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.growing = {t[:k] for t in tokens for k in range(1, len(t))}
        self.fits: dict[tuple[str | None, str], bool] = {}
        start = ("", ((0, None, 0),))
        self.states, self.known = [start], {start: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.ends: list[dict[str, int]] = [{}]

    def encode(self, symbols: list[str]) -> list[str]:
        """Merge the adjacent pair of lowest rank until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), k) for k, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def letters(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end):
            bare = token[: -len(self.end)]
            return [*bare[:-1], bare[-1:] + self.end]
        return list(token)

    def follows(self, before: str | None, token: str) -> bool:
        """Whether ``token`` stays a token of its own right after ``before``."""
        key = (before, token)
        if key not in self.fits:
            symbols = ([] if before is None else self.letters(before)) + self.letters(token)
            self.fits[key] = self.encode(symbols) == ([token] if before is None else [before, token])
        return self.fits[key]

    def last_token(self, state: int, symbol: str) -> tuple[str, int]:
        """The last token once ``symbol`` is read, and the change in the number of tokens."""
        grown, places = self.states[state]
        for length, before, count in places:
            token = grown[len(grown) - length :] + symbol
            if token in self.tokens and self.follows(before, token):
                return token, count + 1
        return symbol, 1

    def step(self, state: int, letter: str) -> tuple[int, int]:
        token, change = self.last_token(state, letter)
        grown, places = self.states[state]
        kept = tuple((n + 1, before, count - change) for n, before, count in places if grown[len(grown) - n :] + letter in self.growing)
        longest = kept[0][0] if kept else 0
        new = ((grown + letter)[len(grown) + 1 - longest :], (*kept, (0, token, 0)))
        if new not in self.known:
            self.known[new] = len(self.states)
            self.states.append(new)
            self.steps.append({})
            self.ends.append({})
        self.steps[state][letter] = found = (self.known[new], change)
        return found

    def count(self, word: str) -> int:
        state = total = 0
        steps = self.steps
        for letter in word[:-1]:
            state, change = steps[state].get(letter) or self.step(state, letter)
            total += change
        last = self.ends[state].get(word[-1])
        if last is None:
            last = self.ends[state][word[-1]] = self.last_token(state, word[-1] + self.end)[1]
        return total + last


class WordCounts(dict):
    """Tokens of each word between white space, filled in by the transducer."""

    def __init__(self, definition: str):
        super().__init__()
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.machine = Transducer(set(model["vocab"]), merges, model.get("end_of_word_suffix") or "")
        special = [regex.escape(t["content"]) for t in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(special) or "(?!)")
        split = next(p for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", UNICODE_SPACE))
        self.bytes = byte_letters()

    def plain(self, text: str) -> int:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        letters, count = self.bytes, self.machine.count
        return sum(count("".join([letters[b] for b in piece.encode()])) for piece in self.pieces.findall(text))

    def __missing__(self, word: bytes) -> int:
        if word.isalpha():  # ASCII letters stand for themselves and make one piece
            n = self.machine.count(word.lower().decode())
        else:
            text = word.decode("utf-8", "replace")
            found = self.special.findall(text) if "<" in text else ()
            n = len(found) + sum(map(self.plain, self.special.split(text))) if found else self.plain(text)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n
        return n


_compiled: dict[int, WordCounts] = {}


def compiled(definition: str) -> WordCounts:
    """The transducer of a tokenizer file's content, one per worker."""
    key = hash(definition)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = WordCounts(definition)
    return _compiled[key]


def state_map(chunk: bytes, counts: WordCounts) -> tuple[bytes, int, bytes | None]:
    """(text before the first white space, tokens of the middle, text after the last white space).

    A chunk without white space is all head, and its tail is None.
    """
    words = chunk.split()
    if not words:
        return b"", 0, b"" if chunk else None
    if len(words) == 1 and words[0] == chunk:
        return chunk, 0, None
    head = b"" if chunk[:1] in SPACE else words.pop(0)
    tail = b"" if chunk[-1:] in SPACE or not words else words.pop()
    return head, sum(map(counts.__getitem__, words)), tail


def scan(maps: list[tuple[bytes, int, bytes | None]], counts: WordCounts) -> int:
    """Compose the state maps of a text's chunks, in order, and count what was still open."""
    open_parts, total = [], 0
    for head, middle, tail in maps:
        open_parts.append(head)
        if tail is not None:
            word = b"".join(open_parts)
            total += middle + (counts[word] if word else 0)
            open_parts = [tail]
    word = b"".join(open_parts)
    return total + (counts[word] if word else 0)


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file on the machine that starts
    the job.  One row for each input row, repeated rows and null ids included;
    a null text is empty and has no tokens.  An empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text").select("_uid", "id", utf8("text").alias("data"))
    size = F.octet_length("data")
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(chunk_bytes))
    chunks = rows.select("_uid", "id", size.cast("long").alias("n_bytes"), F.posexplode(F.transform(starts, lambda s: F.substring(F.col("data"), s + 1, F.lit(chunk_bytes)))).alias("chunk", "data"))

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = compiled(definition.value)
        for batch in batches:
            maps = [state_map(value.as_py(), counts) for value in batch.column(4)]
            heads, middles, tails = zip(*maps) if maps else ((), (), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(heads, pa.binary()), pa.array(middles, pa.int64()), pa.array(tails, pa.binary())], ["_uid", "id", "n_bytes", "chunk", "head", "middle", "tail"])

    id_type = rows.schema["id"].dataType.simpleString()
    mapped = chunks.mapInArrow(map_chunks, f"_uid long, id {id_type}, n_bytes long, chunk int, head binary, middle long, tail binary")
    texts = mapped.groupBy("_uid").agg(F.first("id").alias("id"), F.first("n_bytes").alias("n_bytes"), F.array_sort(F.collect_list(F.struct("chunk", "head", "middle", "tail"))).alias("maps"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = compiled(definition.value)
        for batch in batches:
            totals = [scan([(m["head"], m["middle"], m["tail"]) for m in maps.as_py()], counts) for maps in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"])

    counted = texts.select("id", "n_bytes", "maps").mapInArrow(compose, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's tokens, and whether they pass the length a model takes."""
    counted = token_counts(table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
