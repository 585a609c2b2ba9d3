"""Text operators against brute force on small, odd tables made up for the test."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest

from fencepost.llm import byte_repeats, decontamination, packing, quality_rules, repeats, simhash, surrogates, token_counts, word_repeats
from fencepost.llm.suffixes import common_prefixes, suffix_array
from fencepost.llm.texts import numbered, tokenizer_file

SCHEMA = "doc_id long, text string, source string, _kept string"


def made_up_texts() -> list[str | None]:
    chance = random.Random(7)
    words = ["".join(chance.choice("abcdeé") for _ in range(chance.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(chance.choice(words) for _ in range(n))
    shared = prose(60)
    texts = [prose(80) for _ in range(12)] + [f"{prose(20)} {shared}\n{prose(15)}" for _ in range(6)]
    return [*texts, texts[0], texts[0] + " end", None, "", " \n ", "a" * 400, prose(40) * 3, "one"]


@pytest.fixture(scope="module")
def docs(spark):
    # _kept clashes with a name used inside the operators.
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"host{i % 3}", "x") for i, t in enumerate(made_up_texts())], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    rows = [(1, "same text " * 30, None, "x")] * 3 + [(None, None, None, None), (None, "other", "h", None), (1, "different", "h", None)]
    return spark.createDataFrame(rows, SCHEMA)


def without_repeats(units: list, length: int) -> list[list]:
    seen, kept = set(), []
    for text in units:
        cut = [False] * len(text)
        for i in range(len(text) - length + 1):
            window = tuple(text[i : i + length])
            if window in seen:
                cut[i : i + length] = [True] * length
            seen.add(window)
        kept.append([u for u, c in zip(text, cut) if not c])
    return kept


def test_suffix_arrays_and_common_prefixes():
    for text in (b"a", b"aaaa", b"banana", b"abracadabra" * 3, bytes(range(250, 0, -1))):
        order = suffix_array(np.frombuffer(text, np.uint8))
        expect = sorted(range(len(text)), key=lambda i: text[i:])
        assert list(order) == expect
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for before, i in zip(expect, expect[1:]):
            assert shared[i] == len(os.path.commonprefix([text[before:], text[i:]]))


def test_repeated_bytes_are_cut(docs):
    texts = [(t or "").encode() for t in made_up_texts()]
    got = {r.doc_id: r for r in byte_repeats.without_repeats(docs, digest_only=True).collect()}
    for i, kept in enumerate(without_repeats([list(t) for t in texts], 100)):
        assert (got[i].n_removed, got[i].kept_sha256) == (len(texts[i]) - len(kept), sha256(bytes(kept)).hexdigest())


def test_repeated_words_are_cut(docs):
    texts = [(t or "").encode().split() for t in made_up_texts()]
    got = {r.doc_id: r for r in word_repeats.without_repeats(docs).collect()}
    for i, kept in enumerate(without_repeats(texts, 20)):
        assert (got[i].n_words, bytes(got[i].kept)) == (len(texts[i]), b" ".join(kept))


def test_a_phrase_in_many_surroundings_is_not_searched_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(repeats, "FREQUENT", 100, raising=False)
    chance = random.Random(5)
    prose = lambda n: [str(chance.randrange(10**6)) for _ in range(n)]
    phrase, passage = prose(25), prose(30)
    texts = [prose(30) + phrase + prose(30) + (passage if i % 50 == 0 else []) for i in range(300)]

    def search(pieces, *places):
        if len(pieces) > 100:
            raise MemoryError(f"{len(pieces)} pieces in one place")
        return word_repeats.earlier_windows(pieces, *places, 20)

    docs = spark.createDataFrame([(i, " ".join(t).encode()) for i, t in enumerate(texts)], "_uid long, data binary")
    found = repeats.repeated_spans(docs, 20, 4, word_repeats.word_units, word_repeats.word_pieces, search)
    got = {r["_uid"]: repeats.merged(np.array(r.starts), np.array(r.ends)) for r in found.collect()}
    for i, kept in enumerate(without_repeats(texts, 20)):
        assert word_repeats.without(" ".join(texts[i]).encode(), got.get(i, []))[2].decode().split() == kept


def test_windows_are_counted_where_the_last_word_occurs_again():
    text = np.array([1, 2, 0, 5, 4, 1, 1, 3, 0, 5, 4, 1, 1, 3, 0, 4])
    first, second = word_repeats.FMIndex(text).matches(text, np.array([8, 14]), 5)
    assert first == second >= 0


def test_near_duplicates_share_a_component(docs):
    fps = [simhash.fingerprint((t or "").encode()) for t in made_up_texts()]
    label = list(range(len(fps)))
    for _ in fps:
        label = [min(label[j] for j, b in enumerate(fps) if (a ^ b).bit_count() <= 3) for a in fps]
    got = {r.id: r.component_id for r in simhash.near_duplicates(numbered(docs)).collect()}
    assert [got[i] for i in range(len(fps))] == label
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_token_counts_across_chunks(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path, chunk_bytes=7).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(made_up_texts())}


def test_packing_is_gapless_and_complete(docs):
    rows = packing.packed(docs, tokenizer_file("byte_bpe_50k.json"), size=64).collect()
    assert {r.doc_id for r in rows} == set(range(len(made_up_texts())))
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_edited_benchmark_passages_are_found(spark, docs):
    item = made_up_texts()[3][:200]
    benchmark = spark.createDataFrame([(7, item[:50] + "#" + item[52:]), (8, None), (9, "not in any text at all")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()] == [(3, 7)]
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - 1


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_passages_of_whole_words_equal_brute_force():
    chance = random.Random(2)
    found = 0
    for _ in range(300):
        text = "".join(chance.choice("aab ") for _ in range(14))
        item = "".join(chance.choice("aab ") for _ in range(5))
        ends = [i for i in range(len(text) + 1) if not (0 < i < len(text) and text[i - 1] != " " and text[i] != " ")]
        least = min(edit_distance(item, text[i:j]) for i in ends for j in ends if i <= j)
        passage = decontamination.closest_passage(item, text, 0, len(text), 2)
        assert (passage[0] if passage else None) == (least if least <= 2 else None)
        found += passage is not None
    assert 0 < found < 300


def test_items_match_whole_words_only(spark):
    docs = spark.createDataFrame([("a", "he came yesterday"), ("b", "Yes, he did."), ("c", "他说是的吧")], "doc_id string, text string")
    benchmark = spark.createDataFrame([(1, "yes"), (2, "是的"), (3, "")], "item_id int, text string")
    found = decontamination.leaks(docs, benchmark, least_characters=1)
    assert found.schema["item_id"].dataType.simpleString() == "int"
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [("b", 1), ("c", 2)]
    assert decontamination.leaks(docs, benchmark).isEmpty()
    assert decontamination.drop_leaks(docs, benchmark, least_characters=1, block_characters=1).count() == 1


def test_surrogates_are_distinct_and_keep_their_type(spark):
    # Made-up people and numbers.
    text = "Frau Anna Weber, anna.weber@mail.example.com, +1 (243) 555-5526, 10.1.2.3, 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text), (2, text.replace("Weber", "Meyer")), (3, None), (4, "clean text")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replaced_safely(docs, "key").collect()}
    assert got[3] is None and got[4] == "clean text" and got[1] != got[2]
    for value in ("Anna", "Weber", "anna.weber", "555-5526", "10.1.2.3", "4111 1111"):
        assert value not in got[1]
    assert got[1].split()[1] in surrogates.FIRST_NAMES[0]
    digits = "".join(c for c in got[1][-19:] if c.isdigit())
    assert surrogates.check_digit(digits[:-1]) == int(digits[-1])


def test_names_are_replaced_alike_wherever_they_stand():
    # Made-up people.
    text = "Anna Weber and Dr. Weber met Mr J. Smith. Later Smith left, and so did Weber's friend Ludwig. Prof. Dr. Eva von Stein and Mr O'Neil stayed."
    new = surrogates.replaced(text, b"key")[0]
    for value in ("Anna", "Weber", "J.", "Smith", "Eva", "Stein", "Neil"):
        assert value not in new
    words, before = new.replace(".", "").replace("'s", "").split(), text.replace(".", "").replace("'s", "").split()
    for value in ("Weber", "Smith"):
        assert len({w for w, b in zip(words, before) if b == value}) == 1
    assert [b for w, b in zip(words, before) if w != b] == "Anna Weber Weber J Smith Smith Weber Eva Stein O'Neil".split()


def test_an_address_after_a_phone_number_keeps_its_surrogate():
    # Made-up numbers.
    hits = surrogates.replaced("+1 (826) 555-4081 190.137.223.204", b"key")[1]
    assert [h[:2] for h in hits] == [("number", "+1 (826) 555-4081"), ("address", "190.137.223.204")]
    assert hits[1] == surrogates.replaced("from 190.137.223.204", b"key")[1][0]


def measures(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, and words in repeated 8-word windows, counted plainly."""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice)


def test_quality_measures_equal_plain_counts(spark, docs):
    odd = ["# a line\n# a line\n \n \n", "a b c d e f g h " * 4 + "end", "x" * 50_000, "nbsp\u00a0inside <tag>|"]
    table = docs.unionByName(spark.createDataFrame([(100 + i, t, "h", None) for i, t in enumerate(odd)], SCHEMA))
    got = {r.row.doc_id: r for r in quality_rules.judged(table).collect()}
    for i, text in [*enumerate(made_up_texts()), *enumerate(odd, 100)]:
        q = got[i].quality
        assert (q.w.n_words, q.c.word_chars, q.c.n_symbols, q.l.n_dup_lines, q.w.n_repeat_words) == measures(text or "")
        assert got[i].base_failed == (q.w.n_words < 20 or 100 * q.w.n_repeat_words > 30 * q.w.n_words)


def test_quality_rules_keep_columns_and_their_values(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r["_kept"] for r in kept.collect()} == {"x"}


def test_ids_may_be_text(spark):
    docs = spark.createDataFrame([("b", "some words " * 30), ("a", "some words " * 30)], "doc_id string, text string")
    assert {r.doc_id: r.n_removed > 0 for r in word_repeats.without_repeats(docs).collect()} == {"a": True, "b": True}
    assert [r.doc_id for r in simhash.keep_one(docs).collect()] == ["a"]
