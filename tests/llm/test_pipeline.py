"""The whole pipeline on a small table made up for the test: clashing column names, nulls and repeated rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fencepost.llm.texts import tokenizer_file

# Names that the stages could be expected to use themselves.
SCHEMA = "doc_id long, text string, source string, _kept string, _uid string, row string, kept int, fp string, ids string"


def made_up_documents() -> list[tuple]:
    chance = random.Random(11)
    words = ["".join(chance.choice("abcdefghij") for _ in range(chance.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(chance.choice(words) for _ in range(n))
    texts = [prose(60) for _ in range(30)] + [prose(3000), None, "", "too short"]
    rows = [(i, t, None if i % 4 == 0 else f"host{i % 3}", f"k{i}", f"u{i}", f"r{i}", i, f"f{i}", f"i{i}") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, *rows[5][1:])]


def test_stages_keep_columns_and_values(spark, scratch):
    rows = made_up_documents()
    leaked = rows[7][1][:150].rsplit(" ", 1)[0]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    benchmark = [(1, leaked), (2, rows[8][1][:5]), (3, None), (1, leaked)]
    spark.createDataFrame(benchmark, "item_id int, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))

    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    good = {r for r in rows if r[1] and len(r[1].split()) >= 20}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, scratch), "tried-stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert {tuple(r) for r in docs.collect()} <= good, name
    # One copy is left of each repeated text, and the leaked document is gone.
    left = [r.text for r in docs.collect()]
    assert sorted(left) == sorted({r[1] for r in good} - {rows[7][1]})

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    packed: dict = {}
    for r in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: r.start):
        packed.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, np.uint32).tolist())
    decoded = [library.decode(ids[:-1], skip_special_tokens=False) for ids in packed.values()]
    assert sorted(decoded) == sorted(left)


@pytest.mark.parametrize("rows", [[], [(None,) * 9] * 2])
def test_empty_tables_and_rows_of_nulls(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
