"""Toxic documents, found by a support vector machine over a subsequence kernel.

The kernel compares two words by the letter triples they share, in order but
not necessarily side by side; each letter skipped weakens a triple.  An insult
with a letter slipped in or punctuation between its letters therefore stays
close to the plain one.  Letters that stand alone in a row are joined to one more
word, so an insult spelled with spaces is compared as well.

Comparing every word with every training word would be too slow, so the kernel
is approximated from a few hundred landmarks (Nystrom): words that labelled
toxic texts use in many different places and others do not.  A document is
described by its closest word to each landmark; a linear support vector machine
over that description, calibrated to a probability, gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.texts import held_out, small_batches, utf8
from fencepost.sources.tables import table

#: Labelled rows that the model is fitted on, at most; taken in the order of a hash of their ids.
TRAINING_ROWS = 20_000
LANDMARKS = 128
#: What a triple keeps of its weight for each letter skipped, and how many may be skipped between two letters.
DECAY, SKIPPED = 0.6, 2
#: Kernel values are raised to this power, which sets near matches apart from chance.
SHARPNESS = 4
#: Similarity below which a word says nothing.
LEAST = 0.55
REMEMBERED = 250_000
#: Texts described, and new words compared, at once.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 500, 20_000
#: Landmarks that share an upper bound.
GROUPED = 8
#: One letter in UTF-8, perhaps with punctuation, and three or more of them in a row.
LETTER = rb"[!-/:-@\[-`{-~]*(?:[a-z]|[\xc2-\xf4][\x80-\xbf]{1,3})[!-/:-@\[-`{-~]*"
SPACED = re.compile(rb"(?<!\S)" + LETTER + rb"(?:\s+" + LETTER + rb"){2,}(?!\S)")
EDGE, SYMBOLS = 31, 32
GAPS = [(a, b) for a in range(1, SKIPPED + 2) for b in range(1, SKIPPED + 2)]

#: A symbol for each character: 1 to 26 for a to z, 27 to 30 for other letters, 0 for what is skipped.
SYMBOL = np.zeros(1 << 16, np.uint8)
for _c in range(1, 1 << 16):
    _letter = chr(_c).lower()[:1]
    if _letter.isalpha():
        SYMBOL[_c] = ord(_letter) - 96 if "a" <= _letter <= "z" else 27 + ord(_letter) % 4
SYMBOL[0] = EDGE


def triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(word, triple, weight) of all letter triples, word ends included, one array per way of skipping."""
    text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
    text = SYMBOL[np.minimum(text, len(SYMBOL) - 1)]
    text = text[text > 0].astype(np.int64)
    edge = text == EDGE
    word = np.cumsum(edge) - 1
    for a, b in GAPS:
        n = len(text) - a - b
        if n <= 0:
            continue
        last = word[a + b :] - edge[a + b :]
        inside = last == word[:n]
        triple = (text[:n] * SYMBOLS + text[a : a + n]) * SYMBOLS + text[a + b :]
        yield word[:n][inside], triple[inside], DECAY ** (a + b - 2)


def norms(words: list[str]) -> np.ndarray:
    total = np.zeros(len(words))
    for word, _, weight in triples(words):
        total += weight**2 * np.bincount(word, minlength=len(words))[: len(words)]
    return np.sqrt(np.maximum(total, 1e-9))


def candidates(text: bytes) -> set[bytes]:
    """The distinct words of a text, and those spelled with white space between their letters."""
    text = text.lower()
    return {*text.split(), *(b"".join(run.split()) for run in SPACED.findall(text))}


class Landmarks:
    """Similarities of words to the landmarks, and the closest one of each document."""

    def __init__(self, words: list[str]):
        self.words = words
        self.weights = np.zeros((SYMBOLS**3, len(words)), np.float32)
        for word, triple, weight in triples(words):
            np.add.at(self.weights, (triple, word), weight)
        self.weights /= norms(words)
        # The largest weight of each triple among groups of neighbouring landmarks; sorted words make similar ones meet.
        first = np.arange(0, max(1, len(words)), GROUPED)
        self.most = np.maximum.reduceat(self.weights, first, axis=1) if words else np.zeros((SYMBOLS**3, 1), np.float32)
        self.close: dict[bytes, np.ndarray | None] = {}

    def similarities(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.words)), np.float32)
        for word, triple, weight in triples(words):
            if len(word):
                # Triples come word by word.
                first = np.flatnonzero(np.diff(word, prepend=-1))
                out[word[first]] += weight * np.add.reduceat(self.weights[triple], first, axis=0)
        return (np.minimum(out / norms(words)[:, None], 1) ** SHARPNESS).astype(np.float32)

    def learn(self, new: list[bytes]) -> None:
        """Compare words not met before; a cheap upper bound rules most of them out."""
        self.close.update(dict.fromkeys(new))
        words = [w.decode("utf-8", "replace").replace("\0", "") for w in new]
        bound, norm = np.zeros((len(words), self.most.shape[1]), np.float32), np.zeros(len(words))
        for word, triple, weight in triples(words):
            if len(word):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                bound[word[first]] += weight * np.add.reduceat(self.most[triple], first, axis=0)
            norm += weight**2 * np.bincount(word, minlength=len(words))
        near = np.flatnonzero(bound.max(axis=1) >= LEAST * np.sqrt(norm) + 1e-9)
        for k in range(0, len(near), 1000):
            part = near[k : k + 1000]
            rows = self.similarities([words[i] for i in part])
            for j in np.flatnonzero(rows.max(axis=1) >= LEAST**SHARPNESS):
                self.close[new[part[j]]] = rows[j].copy()

    def describe(self, texts: Iterator[bytes]) -> np.ndarray:
        """For each text, the similarity of its closest word to every landmark."""
        out, texts = [np.zeros((0, len(self.words)), np.float32)], iter(texts)
        while sets := [candidates(text) for text in islice(texts, TEXTS_AT_ONCE)]:
            if len(self.close) > REMEMBERED:
                self.close.clear()
            new = [w for w in set().union(*sets) if w not in self.close] if self.words else []
            for k in range(0, len(new), WORDS_AT_ONCE):
                self.learn(new[k : k + WORDS_AT_ONCE])
            for words in sets:
                rows = [row for row in map(self.close.get, words) if row is not None]
                out.append(np.max(rows, axis=0, keepdims=True) if rows else np.zeros((1, len(self.words)), np.float32))
        return np.concatenate(out)


_landmarks: dict[tuple[str, ...], Landmarks] = {}


def landmarks_of(words: tuple[str, ...]) -> Landmarks:
    if words not in _landmarks:
        _landmarks.clear()
        _landmarks[words] = Landmarks(list(words))
    return _landmarks[words]


def chosen_landmarks(labelled: DataFrame, n: int) -> list[str]:
    """Words used in many different places of toxic texts and hardly in others.

    Places are told apart by the word before, so that copies of one text count once.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    pairs = labelled.select("toxic", words.alias("w"))
    pairs = pairs.select("toxic", F.explode(F.zip_with("w", F.concat(F.array(F.lit("")), F.col("w")), lambda w, before: F.struct(w.alias("word"), before.alias("before")))).alias("p"))
    pairs = pairs.where("p.word is not null and length(p.word) > 2").select("toxic", "p.word", "p.before").distinct()
    counts = pairs.groupBy("word").agg(F.sum(F.col("toxic").cast("long")).alias("toxic"), F.count("*").alias("all"))
    clean = F.col("all") - F.col("toxic")
    best = counts.where((F.col("toxic") >= 3) & (clean * 20 <= F.col("toxic"))).orderBy(F.desc(F.col("toxic") - 20 * clean), "word").limit(n)
    return [r["word"] for r in best.collect()]


def support_vector_machine(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine with squared hinge loss, by Newton steps; ``y`` is -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        active = y * (x @ w) < 1
        near = x[active]
        new = np.linalg.solve(near.T @ near + keep, near.T @ y[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = (w + new) / 2 if _ > 20 else new
    return w[:-1], float(w[-1])


def calibrated(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method)."""
    up, down = toxic.sum(), len(toxic) - toxic.sum()
    target = np.where(toxic > 0, (up + 1) / (up + 2), 1 / (down + 2))
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target) + 1e-6 * w)
        w = w - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fitted(labelled: DataFrame, n_landmarks: int = LANDMARKS) -> tuple[tuple[str, ...], np.ndarray, float]:
    """Landmarks, their weights and the offset, from rows with ``text`` and ``toxic`` (0 or 1).

    Without any labelled toxic row, every text scores near zero.
    """
    words = tuple(sorted(chosen_landmarks(labelled, n_landmarks)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = landmarks_of(words).describe(t.as_py() for t in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["toxic", "x"])

    rows = labelled.select(F.col("toxic").cast("int").alias("toxic"), utf8("text").alias("data")).mapInArrow(describe, "toxic int, x binary").toPandas()
    toxic = rows["toxic"].to_numpy()
    if not words or not len(rows) or toxic.min() == toxic.max():
        return words, np.zeros(len(words)), -6.0
    x = np.stack([np.frombuffer(r, np.float32) for r in rows["x"]]).astype(float)
    values, vectors = np.linalg.eigh(landmarks_of(words).similarities(list(words)).astype(float))
    values = np.maximum(values, 1e-2)
    root = vectors / np.sqrt(values) @ vectors.T
    w, offset = support_vector_machine(x @ root, np.where(toxic > 0, 1.0, -1.0))
    weights = root @ w
    slope, shift = calibrated(x @ weights + offset, toxic)
    return words, slope * weights, slope * offset + shift


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``id_col``, ``held_out`` and ``score`` (0 to 1) of every row of ``docs``.

    The model learns from the labels of rows that are not held out: those whose
    crc32 of the id modulo 4 is not 2, and of them at most ``training_rows``.
    Null and empty texts are scored as texts without insults.  Repeated rows
    are scored each.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("toxic")).where(F.col("toxic").isNotNull() & F.col("_id").isNotNull() & ~held_out("_id", 4))
    sample = known.orderBy(F.xxhash64("_id"), "_id", "toxic").limit(training_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    # The sample is bounded by training_rows.
    words, weights, offset = fitted(texts.join(F.broadcast(sample), "_id").select("text", "toxic"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = landmarks_of(words).describe(t.as_py() for t in batch.column(2)) @ weights + offset
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], [id_col, "held_out", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, held_out(id_col, 4).alias("held_out"), utf8(text_col)).mapInArrow(score, f"{id_col} {kind}, held_out boolean, score double")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's probability of being toxic, and the verdict at ``threshold``."""
    small_batches(spark)
    scored = toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
