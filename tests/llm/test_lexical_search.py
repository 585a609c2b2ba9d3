"""Ranked search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fencepost.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs: list[tuple], queries: list[tuple], top: int = 10) -> list[tuple]:
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    rows = []
    for item, text in set(queries):
        scores = []
        for doc, count in counts:
            m, score = 0, 0
            if count:
                m = 100 - 75 + 75 * count.total() * n_docs // all_terms
            for term in split(text):
                if tf := count[term]:
                    df = sum(term in c for _, c in counts)
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made up for the test: documents of all sizes, copies that tie, and terms of odd characters."""
    chance = random.Random(11)
    words = ["".join(chance.choice("abcÉé1") for _ in range(chance.randint(1, 4))) for _ in range(400)]
    prose = lambda n: chance.choice(" -,\n").join(chance.choice(words).title() for _ in range(n))
    docs = [prose(chance.choice((1, 5, 30, 30, 200))) for _ in range(300)]
    return list(enumerate([*docs, prose(6000), *[docs[7]] * 30, None, "", " - ", "a" * 10_000, "É é a"]))


def test_ranking_equals_brute_force(spark, texts):
    queries = [(k, " ".join((texts[k * 5][1] or "").split()[:20])) for k in range(40)] + [(90, "nothing_like_it"), (91, None), (92, "a a A b"), (92, "a a A b")]
    docs = spark.createDataFrame([(*row, "x", 0) for row in texts], "doc_id long, text string, item string, score int").repartition(5)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "item_id int, text string, rank string")
    expect = brute_force(texts, queries)
    assert sorted(map(tuple, lexical_search.ranked(docs, asked).collect())) == expect
    # Several blocks of queries give the same.
    assert sorted(map(tuple, lexical_search.ranked(docs, asked, query_characters=1500).collect())) == expect


def test_bounds_are_never_below_scores_and_mostly_close(texts):
    data = [((text or "").encode(), doc) for doc, text in texts]
    counts = {doc: Counter(lexical_search.terms(text)) for text, doc in data}
    items = [counts[k] for k in range(0, 40, 4)]
    weight = {t: 1000 for item in items for t in item}
    asked = lexical_search.Queries(items, 300, 30_000, weight)
    close = []
    for uids, sizes, size, bitmaps in lexical_search.blocks_of([d for _, d in data], [t for t, _ in data]):
        bounds = asked.bounds(np.array(sizes), size, bitmaps)
        for item in range(len(items)):
            for uid, n, bound in zip(uids, sizes, bounds[item]):
                score = asked.score(item, counts[uid], n)
                assert score <= bound
                close.append(bound <= 1.25 * score)
    assert sum(close) > 0.9 * len(close)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (1, "red fox"), (1, "red fox"), (2, "blue")], "doc_id long, text string")
    asked = spark.createDataFrame([(5, "fox")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in lexical_search.ranked(docs, asked).orderBy("rank").collect()] == [(1, None), (2, 1), (3, 1)]
    assert lexical_search.ranked(docs.where("false"), asked).isEmpty()
    assert lexical_search.ranked(docs, asked.where("false")).isEmpty()
