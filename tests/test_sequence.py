"""The bucketed sequence operators against a brute-force walk of each sequence."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from fencepost.operators import sequence
from fencepost.operators.sequence import evenly_cut, predecessors, running_max, running_position

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(-5, 5)),
    min_size=0,
    max_size=40,
)


def _frame(spark, rows):
    # Made-up rows: key, position and a value; repeated (key, position) pairs are stored copies.
    return spark.createDataFrame(rows, "k string, pos bigint, v int")


def _sequences(rows):
    seqs = defaultdict(dict)
    for k, pos, v in rows:
        seqs[k].setdefault(pos, v)
    return {k: sorted(d.items()) for k, d in seqs.items()}


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, k=st.integers(1, 3), width=st.sampled_from([1, 2, 3, 5, 1000]))
def test_predecessors_match_brute_force(spark, rows, k, width):
    first_copy = {}
    for r in rows:
        first_copy.setdefault((r[0], r[1]), r)
    # Stored copies are identical rows: repeat the first row of each (key, position).
    rows = [first_copy[(r[0], r[1])] for r in rows]
    df = _frame(spark, rows)
    out = predecessors(df, ["k"], ["pos"], ["pos", "v"], k=k, bucket_width=width, drop_copies=True)
    got = {}
    for r in out.collect():
        got[(r.k, r.pos)] = tuple(None if r[f"prev{j}"] is None else r[f"prev{j}"].pos for j in range(1, k + 1))
    expect = {}
    for key, seq in _sequences(rows).items():
        for i, (pos, _) in enumerate(seq):
            expect[(key, pos)] = tuple(seq[i - j][0] if i - j >= 0 else None for j in range(1, k + 1))
    assert got == expect


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.sampled_from([1, 2, 7, 1000]), inclusive=st.booleans())
def test_running_max_matches_brute_force(spark, rows, width, inclusive):
    rows = list({(k, p): (k, p, v) for k, p, v in rows}.values())
    out = running_max(_frame(spark, rows), ["k"], ["pos"], F.col("v"), "m", inclusive=inclusive, bucket_width=width)
    got = {(r.k, r.pos): r.m for r in out.collect()}
    expect = {}
    for key, seq in _sequences(rows).items():
        best = None
        for pos, v in seq:
            if inclusive:
                best = v if best is None else max(best, v)
                expect[(key, pos)] = best
            else:
                expect[(key, pos)] = best
                best = v if best is None else max(best, v)
    assert got == expect


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, k=st.integers(1, 3), shares=st.sampled_from([1, 2, 5, 40]))
def test_sequences_in_any_order_match_brute_force(spark, rows, k, shares):
    # Ordered by a value that repeats and falls below zero, then by position: no offsets at all.
    df = _frame(spark, list(dict.fromkeys(rows))).distinct()
    along = F.col("v").cast("double")
    near = predecessors(df, ["k"], ["v", "pos"], ["v", "pos"], k=k, along=along, shares=shares)
    high = running_max(df, ["k"], ["v", "pos"], F.col("pos"), "m", along=along, shares=shares)
    got = {(r.k, r.v, r.pos): tuple(r[f"prev{j}"] and tuple(r[f"prev{j}"]) for j in range(1, k + 1)) for r in near.collect()}
    most = {(r.k, r.v, r.pos): r.m for r in high.collect()}
    for key in {r[0] for r in rows}:
        seq = sorted({(v, pos) for name, pos, v in rows if name == key})
        for i, (v, pos) in enumerate(seq):
            assert got.pop((key, v, pos)) == tuple(seq[i - j] if i >= j else None for j in range(1, k + 1))
            assert most.pop((key, v, pos)) == max(p for _, p in seq[: i + 1])
    assert not got and not most


def test_a_sequence_with_most_rows_is_cut_and_others_stay_whole(spark):
    df = spark.range(10_000).selectExpr("if(id % 10 = 0, id, -1) AS k", "id AS pos")
    parts = evenly_cut(df, ["k"], F.col("pos").cast("double"), shares=20).groupBy("k").agg(
        F.count_distinct("_seq_bucket").alias("n"), F.max("_seq_bucket").alias("last")
    )
    assert {(r.k == -1, r.n) for r in parts.collect()} == {(True, 20), (False, 1)}


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, width=st.sampled_from([1, 3, 1000]))
def test_running_position_over_all_keys(spark, rows, width):
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    rows = [first[(r[0], r[1])] for r in rows]
    out = running_position(_frame(spark, rows), [], ["k", "pos"], "n", bucket_width=width, drop_copies=True)
    got = sorted((r.n, r.k, r.pos) for r in out.collect())
    distinct = sorted({(k, p) for k, p, _ in rows})
    assert got == [(i + 1, k, p) for i, (k, p) in enumerate(distinct)]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, n=st.integers(1, 12))
def test_first_distinct_rows(spark, rows, n):
    from fencepost.operators.sequence import first_distinct_rows

    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    # Stored copies are identical rows; some keys are stored many times over.
    rows = [first[(r[0], r[1])] for r in rows for _ in range(3 if r[2] > 2 else 1)]
    got = [tuple(r) for r in first_distinct_rows(_frame(spark, rows), ["k", "pos"], n).collect()]
    assert got == sorted(first.values())[:n]


def test_sequences_are_not_merged_into_few_tasks(spark):
    # Rows this much alike take next to no space once compressed, yet all of it once sorted.
    rows = spark.range(80_000).selectExpr("if(id < 0, 'b', 'a') as k", "id as pos")
    out = predecessors(rows, ["k"], ["pos"], ["pos"], bucket_width=1000)
    most = out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 40_000


def test_larger_tables_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 2000)
    rows = spark.range(80_000).selectExpr("id % 100 as k", "id as pos")
    for how in ({"bucket_width": 500, "rows": 80_000}, {"along": F.col("pos").cast("double")}):
        for out in (predecessors(rows, ["k"], ["pos"], ["pos"], **how), sequence.running_max(rows, ["k"], ["pos"], F.col("pos"), "m", **how)):
            most = out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            assert most < 8_000  # a tenth of the rows, though there are only 8 shuffle partitions
