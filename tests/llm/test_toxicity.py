"""Toxicity scores on held-out texts; the insults and labels are made up for the test."""

from __future__ import annotations

import random

from fencepost.llm.toxicity import Landmarks, toxicity_scores

INSULTS = ["blockhead", "nitwit", "dimwit"]


def test_kernel_tolerates_inserted_letters_and_gaps():
    near = Landmarks(INSULTS).similarities(["nitwit", "n.i.t.w.i.t", "nitxwit", "table"]).max(axis=1)
    assert near[0] > 0.99 and near[1] > 0.99 and near[2] > 5 * near[3]


def test_insults_spelled_with_spaces_are_compared():
    rows = Landmarks(INSULTS).describe([b"you n i t w i t", b"what a D. i. m.  w. i. t. you are", b"plan a or b", b"nothing here"])
    assert [row > 0.3 for row in rows.max(axis=1)] == [True, True, False, False]


def test_held_out_texts_are_told_apart(spark):
    chance = random.Random(3)
    word = lambda: "".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 7)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(30)]
        if i % 4 == 0:
            words[chance.randrange(1, 30)] = chance.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    scored = toxicity_scores(docs, labels).collect()
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    toxic = {i: y for i, _, y in rows}
    held = [r for r in scored if r.held_out and r.doc_id in toxic]
    assert sum((r.score >= 0.3) == toxic[r.doc_id] for r in held) >= 0.95 * len(held)
