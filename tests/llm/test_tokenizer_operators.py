"""Encoding, decoding and aligning tokens, against the tokenizer libraries and brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fencepost.llm import alignment, packing, trie_codec
from fencepost.llm.texts import tokenizer_file

WORDS, BYTES, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def odd_texts() -> list[str | None]:
    """Made up for the test: letters that change with case or normal form, odd white space, special tokens as text."""
    chance = random.Random(3)
    letters = "abcdeABÉé́ \x1c\x85\xa0　'sStTß ΣσİIı0123٣½,.\n\tﬁ漢字😀‍\0"
    made = ["".join(chance.choice(letters) for _ in range(chance.randint(0, 40))) for _ in range(300)]
    prose = " ".join(chance.choice(("The", "quick", "foxes,", "don't", "RUN.", "naïvely")) for _ in range(3000))
    return [*made, None, "", " ", "\n\n", "a" * 5000, "x<|endoftext|>y <|startoftext|>", "a▁b", "<0x41> <s>", prose, prose, "Same text."]


@pytest.fixture(scope="module")
def docs(spark):
    # The columns ids, id and row clash with names used inside the operators.
    rows = [(k, text, "i", "d", "r") for k, text in enumerate(odd_texts())] + [(None, "No id", None, None, None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, id string, row string")


def test_ids_and_decoded_texts_are_those_of_the_library(docs):
    library = Tokenizer.from_file(tokenizer_file(WORDS))
    rows = trie_codec.decoded(trie_codec.encoded(docs, tokenizer_file(WORDS)), tokenizer_file(WORDS)).collect()
    assert len(rows) == docs.count()
    texts = dict(enumerate(odd_texts())) | {None: "No id"}
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_every_shared_beginning_is_walked_once():
    codec = trie_codec.Codec(open(tokenizer_file(WORDS), encoding="utf-8").read())
    walked = []
    step = codec.trie.last_token
    codec.trie.last_token = lambda path, word, depth, ended: walked.append((word[:depth], ended)) or step(path, word, depth, ended)
    dict(codec.trie.encoded(["under", "understand", "understood", "under", "understands"]))
    assert len(walked) == len(set(walked)) == len("understands") - 1 + len("oo") + 4


def test_packed_texts_are_encoded_whole_with_the_ids_of_the_library():
    encoder = packing.TextIds(open(tokenizer_file(BYTES), encoding="utf-8").read())
    library, calls = Tokenizer.from_file(tokenizer_file(BYTES)), []
    whole = encoder.encoding.encode_to_numpy
    encoder.encoding.encode_to_numpy = lambda text, **how: calls.append(text) or whole(text, **how)
    texts = [t or "" for t in odd_texts()]
    for text in texts:
        assert np.frombuffer(encoder.ids(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert calls == texts


def brute_force_alignment(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(tokenizer_file(BYTES)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    first.encode_special_tokens = True
    of = {chr(c): bytes([b]) for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], [*range(33, 127), *range(161, 173), *range(174, 256)])}
    of |= {chr(256 + k): bytes([b]) for k, b in enumerate(b for b in range(256) if chr(b) not in of)}
    links, shown = [], []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [b"".join(of[c] for c in first.id_to_token(k)) for k in a]
        pieces = [second.id_to_piece(k) for k in b]
        b_bytes = [bytes.fromhex(p[3:5]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b = [], []
        a_ends, b_ends = np.cumsum(list(map(len, a_bytes))).tolist()[: len(a)], np.cumsum(list(map(len, b_bytes))).tolist()[: len(b)]
        pairs = [(i, b_ends.index(end)) for i, end in enumerate(a_ends) if end in b_ends]
        starts = [(-1, -1), *pairs]
        groups = [(a[i + 1 : k + 1], b[j + 1 : m + 1]) for (i, j), (k, m) in zip(starts, pairs)]
        links.append([(a[i], b[j]) for i, j in pairs])
        shown.append((len(a), len(b), len(pairs), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)))
    count = Counter(link for text in links for link in text)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return [(*s, len(t), sum(count[x] == highest[x[1]] for x in t), sum(count[x] for x in t)) for s, t in zip(shown, links)]


def test_alignment_equals_brute_force(docs):
    files = tokenizer_file(BYTES), tokenizer_file(PIECES)
    texts = [*odd_texts(), "No id", "No id"]
    got = alignment.with_link_counts(alignment.token_groups(docs, *files), *files).orderBy(F.col("id").asc_nulls_last())
    columns = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert [tuple(r) for r in got.select(columns).collect()] == brute_force_alignment(texts)


def test_tables_without_rows(docs):
    none = docs.where("false")
    files = tokenizer_file(BYTES), tokenizer_file(PIECES)
    assert trie_codec.decoded(trie_codec.encoded(none, tokenizer_file(WORDS)), tokenizer_file(WORDS)).isEmpty()
    assert alignment.with_link_counts(alignment.token_groups(none, *files), *files).isEmpty()
